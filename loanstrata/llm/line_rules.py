"""Rule-based quality filtering: clean each text line by line, then reject documents with too much text removed."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm.rows import WORD_PATTERN, pack_row, unpack_row, sanitize_text
from loanstrata.llm.words import Words
from loanstrata.llm.workers import chunked_udf

SYMBOL = "[#*$%&|<>]"

_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_DOUBLED_MARK = "[!?]{2,}"
_SEPARATOR = r"\s[|>»›·•/]\s"
_NAVIGATION = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|(?:next|previous) (?:page|post|article)|back to top|read more"
    r"|skip to (?:main )?content|log ?(?:in|out)|sign (?:in|up|out)|(?:contact|about) us|page \d+ of \d+"
    r"|share(?: this| on \w+)?|print|(?:load|show|learn) more|click here|add to cart|leave a (?:comment|reply))\W*+$"
)
_BOILERPLATE = (
    "(?:uses?|accept(?: all)?) cookies|cookie (?:policy|settings)|privacy policy|terms (?:of (?:use|service)|and cond)"
    "|all rights reserved|(?:enable|requires) javascript|javascript is (?:disabled|required)|lorem ipsum"
    "|to our newsletter|follow us on|powered by|your browser does not"
)
# Prefilter: every `_BOILERPLATE` match contains one of these substrings, which are much faster to search for.
_BOILERPLATE_HINTS = (
    "cookie",
    "privacy",
    "terms ",
    "reserved",
    "javascript",
    "lorem",
    "newsletter",
    "follow us",
)
_BOILERPLATE_HINTS += ("powered", "browser")

_METRIC_COLUMNS = ("n_words", "word_chars", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """Line-level and document-level thresholds. Ratios are percentages, and a value equal to its threshold passes."""

    max_symbol_percent: int = 15
    chars_per_doubled_mark: int = 40
    chars_per_separator: int = 30
    max_boilerplate_chars: int = 200
    max_lost_percent: int = 50
    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes all of them."""
        byte_length = F.octet_length(line)

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(line, F.lit(pattern)).cast("long")

        def exceeds_density(pattern: str, chars_per_match: int) -> Column:
            return (count_matches(pattern) - 1) * chars_per_match > byte_length

        def is_boilerplate(lowercased: Column) -> Column:
            return F.exists(
                F.lit(list(_BOILERPLATE_HINTS)), lowercased.contains
            ) & lowercased.rlike(_BOILERPLATE)

        is_short = byte_length <= self.max_boilerplate_chars
        return (
            F.when(
                line.rlike(_NAVIGATION)
                | exceeds_density(_SEPARATOR, self.chars_per_separator),
                "navigation",
            )
            .when(
                is_short & F.exists(F.array(F.lower(line)), is_boilerplate),
                "boilerplate",
            )
            .when(
                100 * count_matches(SYMBOL)
                > self.max_symbol_percent * byte_length.cast("long"),
                "symbols",
            )
            .when(
                ~line.rlike(_SENTENCE_END)
                | exceeds_density(_DOUBLED_MARK, self.chars_per_doubled_mark),
                "punctuation",
            )
        )


def apply_line_rules(
    docs: DataFrame, rules: LineRules = LineRules(), text_column: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and filter flags to every row.

    - `clean_text`: the deduplicated lines that contain a word and pass every rule.
    - `broken_rules`: the rules that removed a line. `lost_share`: the fraction of characters they removed,
      computed over distinct lines so that dropping a duplicate line does not penalise its document.
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, and `n_repeat_words` (words in an n-gram that occurs
      more than once in the text) are computed before cleaning.
    - `base_failed`: the text is too short or too repetitive. `kept`: it is neither, and `lost_share` is within
      the threshold.

    A text without words gets zero for every metric and is rejected. Rows are evaluated independently.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        chars = words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.ids])
        repeated = words.totals(words.in_repeated_window(rules.repeat_window))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), pa.array(chars), pa.array(repeated)],
            _METRIC_COLUMNS,
        )

    def evaluate_line(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.broken_rule(line).alias("rule"))

    def count_chars(lines: Column) -> Column:
        return F.length(F.array_join(lines["line"], ""))

    text = sanitize_text(F.col("row")[text_column])
    metrics_udf = chunked_udf(
        docs.sparkSession,
        compute_metrics,
        ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )
    evaluated = (
        pack_row(repartition_small_scan(docs))
        .withColumn("measures", metrics_udf(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("judged", F.transform(F.array_distinct("lines"), evaluate_line))
        .withColumn("failed", F.filter("judged", lambda line: line.rule.isNotNull()))
        .withColumn(
            "lost",
            F.coalesce(
                F.try_divide(
                    count_chars(F.col("failed")), count_chars(F.col("judged"))
                ),
                F.lit(0.0),
            ),
        )
    )
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    output_columns = {
        "clean_text": F.array_join(
            F.filter("judged", lambda line: line.rule.isNull())["line"], "\n"
        ),
        "broken_rules": F.array_sort(F.array_distinct("failed.rule")),
        "lost_share": F.col("lost"),
        **{name: F.col("measures")[name] for name in _METRIC_COLUMNS},
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size("judged")).cast("long"),
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost") <= rules.max_lost_percent / 100),
    }
    return unpack_row(evaluated, output_columns)
