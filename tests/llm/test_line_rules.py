import pytest
from pyspark.sql import functions as F

from loanstrata.llm import queries
from loanstrata.llm.line_rules import LineRules, apply_line_rules
from tests.llm import plain
from tests.support import get_data_dir

# Synthetic lines mapped to the rule each one violates, or None if it passes.
LINE_RULE_CASES = {
    "A plain sentence.": None,
    'He said: "Stop!" and left': None,
    "これは文です。": None,
    "It rose 5% to $12, or 3 / 4 of the target.": None,
    "no end in sight": "punctuation",
    "BUY!! NOW!! WHY WAIT??": "punctuation",
    "Home | News | Sport | Contact.": "navigation",
    "« Read more...": "navigation",
    "This site uses Cookies.": "boilerplate",
    plain.generate_prose(1, 60) + " We changed the privacy policy.": None,
    "win### big$$$ today.***": "symbols",
}


def test_reports_expected_rule_violation_for_each_line(spark):
    result_df = plain.documents(spark, enumerate(LINE_RULE_CASES)).select(
        "text", LineRules().broken_rule(F.col("text"))
    )
    assert dict(result_df.collect()) == LINE_RULE_CASES


def test_metrics_match_brute_force(spark):
    texts = [
        *plain.load_sample_texts().values(),
        *plain.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b",
        "c a b c",
    ]
    texts += [plain.generate_prose(2, 200_000)]
    texts += [
        plain.generate_prose(3, 49),
        plain.generate_prose(3, 50),
        *(f"{'x ' * count}{plain.generate_prose(4, 30)}" for count in (30, 31)),
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = apply_line_rules(plain.documents(spark, enumerate(texts)))
    actual = result_df.orderBy("doc_id").select(*metric_columns, "kept").collect()
    assert [row[:-1] for row in actual] == [
        plain.compute_text_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)


def test_filters_lines_then_rejects_documents_over_removal_threshold(spark):
    valid_text = plain.generate_prose(5, 80)
    texts = [
        f"Menu\n{valid_text}\n\nFine.\nFine.",
        f"{valid_text}\n{'x' * len(valid_text)}",
        f"{valid_text}\n{'x' * (len(valid_text) + 1)}",
        None,
    ]
    docs_df = plain.with_clashing_columns(
        plain.documents(spark, enumerate(texts))
    ).withColumn("kept", F.lit("old"))
    actual = (
        apply_line_rules(docs_df.union(docs_df)).distinct().orderBy("doc_id").collect()
    )
    assert [
        (row.clean_text, row.broken_rules, row.kept, row.lines) for row in actual
    ] == [
        (f"{valid_text}\nFine.", ["navigation"], True, "lines"),
        (valid_text, ["punctuation"], True, "lines"),
        (valid_text, ["punctuation"], False, "lines"),
        ("", [], False, "lines"),
    ]
    assert apply_line_rules(docs_df.limit(0)).isEmpty()


def test_filter_results_agree_with_quality_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.line_rule_verdicts(spark, get_data_dir("sf0.01")).collect()
    }
    labels = [
        label
        for label in plain.load_sample_rows("labels", "sf0.01")
        if not results_by_id[label["doc_id"]].base_failed
    ]
    correct_count = sum(
        results_by_id[label["doc_id"]].kept == label["quality"] for label in labels
    )
    assert correct_count / len(labels) == pytest.approx(1, abs=0.06)
