from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanstrata.llm import mixing, queries
from loanstrata.llm.mixing import MixPlan, MixSettings, permute_index
from loanstrata.sources.storage import materialize
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import get_data_dir, to_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SMALL_MIX_SETTINGS = MixSettings(block_words=8, shard_blocks=16)


def numbered(doc_id: int, word_count: int) -> str:
    return " ".join(f"{doc_id}.{i}" for i in range(word_count))


ROWS = [
    (
        doc_id,
        numbered(doc_id, 3 + doc_id % 17),
        ["web", "web", "books", None, "", "Zines"][doc_id % 6],
    )
    for doc_id in range(60)
]
ROWS += [
    (60, numbered(60, 900), "web"),
    (61, numbered(61, 2), "é"),
    (None, numbered(62, 9), "books"),
    ROWS[2],
    ROWS[2],
]
ROWS += [(63, None, "silent"), (63, None, "silent"), (64, " \n", "web")]


@pytest.fixture(scope="module")
def mix(spark) -> MixPlan:
    return MixPlan(
        plain.with_clashing_columns(create_small_table(spark, ROWS, SCHEMA)),
        queries.SOURCE_WEIGHTS,
        SMALL_MIX_SETTINGS,
    )


def assert_meets_targets(usage_rows, input_rows) -> None:
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(plain.words(text))
    targets = plain.mix_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in usage_rows) == Counter(
        (r[0], len(plain.words(r[1]))) for r in input_rows
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_sample_corpus_meets_targets_without_python_udfs(spark, monkeypatch):
    def materialize_with_udf_check(df, label):
        assert not plain.uses_python_udf(df)
        return materialize(df, label)

    monkeypatch.setattr(mixing, "materialize", materialize_with_udf_check)
    usage_df = queries.source_mix(spark, get_data_dir("sf0.001"))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in plain.load_sample_rows("documents")
    ]
    assert_meets_targets(usage_df.collect(), rows)
    assert not plain.uses_python_udf(usage_df)


def test_edge_case_rows_meet_targets_and_small_source_is_capped(mix):
    usage_rows = mix.usage().collect()
    assert_meets_targets(usage_rows, ROWS)
    assert [(row.target, row.taken) for row in usage_rows if row.source == "é"] == [
        (6.0, 6)
    ]


def test_blocks_and_documents_match_reported_usage(mix):
    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for row in documents for word in plain.words(row.text)
    )
    assert all(
        (row["key"], row["pieces"], row["a.b"]) == ("key", "pieces", "a.b")
        for row in documents
    )
    reported_counts = Counter()
    for row in mix.usage().collect():
        reported_counts[62 if row.doc_id is None else row.doc_id] += row.taken
    assert (
        Counter(int(float(word)) for word in block_word_counts.elements())
        == reported_counts
    )
    assert sorted(
        block.shard * SMALL_MIX_SETTINGS.shard_blocks + block.slot for block in blocks
    ) == list(range(len(blocks)))
    partial_block_counts = Counter(
        (block.source, block.epoch)
        for block in blocks
        if len(block.words) != SMALL_MIX_SETTINGS.block_words
    )
    assert max(partial_block_counts.values()) == 1
    assert len({block.source for block in blocks if block.shard == 0}) > 2


def test_usage_is_independent_of_input_order_and_partitioning(spark, mix):
    reordered_mix = MixPlan(
        create_small_table(spark, ROWS[::-1], SCHEMA).repartition(3),
        queries.SOURCE_WEIGHTS,
        SMALL_MIX_SETTINGS,
    )
    assert to_sorted_rows(reordered_mix.usage()) == to_sorted_rows(mix.usage())


def test_explicit_weights_exclude_unlisted_sources(spark):
    sources_df = MixPlan(
        create_small_table(spark, ROWS, SCHEMA),
        {"web": 3, None: 1},
        MixSettings(share=0.2),
    ).sources
    budget = 0.2 * sum(len(plain.words(row[1])) for row in ROWS)
    targets = dict(to_sorted_rows(sources_df.filter("target > 0"), "source", "target"))
    assert targets == pytest.approx({"web": budget * 0.75, None: budget / 4})


def test_handles_distinct_source_per_document(spark):
    rows = [
        (
            doc_id,
            numbered(doc_id, 400 if doc_id % 97 == 0 else doc_id % 9),
            f"site-{doc_id}",
        )
        for doc_id in range(1500)
    ]
    rows += [
        (1500, "last of all", None),
        (1501, "beyond the surrogates", "\uffff"),
        (1502, "further on", "\U00010000"),
    ]
    usage_rows = (
        MixPlan(
            create_small_table(spark, rows, SCHEMA),
            queries.SOURCE_WEIGHTS,
            SMALL_MIX_SETTINGS,
        )
        .usage()
        .collect()
    )
    assert_meets_targets(usage_rows, rows)
    assert sum(row.taken == 3 * row.size > 0 for row in usage_rows) > 100


def test_targets_are_capped_when_budget_exceeds_total_capacity(spark):
    rows = [
        (1, "one two", "a"),
        (2, "three four", "b"),
        (3, "five", "c"),
        (4, "six", "unweighted"),
    ]
    sources_df = MixPlan(
        create_small_table(spark, rows, SCHEMA),
        {"a": 0.1, "b": 0.1, "c": 0.7},
        MixSettings(share=10),
    ).sources
    assert dict(to_sorted_rows(sources_df, "source", "target")) == {
        "a": 6,
        "b": 6,
        "c": 3,
        "unweighted": 0,
    }


def test_empty_input_produces_empty_mix(spark):
    mix = MixPlan(create_small_table(spark, [], SCHEMA), queries.SOURCE_WEIGHTS)
    assert (
        mix.usage().isEmpty() and mix.documents().isEmpty() and mix.blocks().isEmpty()
    )


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indexes_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS i"
    )
    permuted = indexes_df.select(
        "size",
        *[permute_index(F.col("i"), F.col("size"), F.lit(key)) for key in (1, 2)],
    ).collect()
    assert sorted(row[:2] for row in permuted) == [
        (size, i) for size in range(1, 40) for i in range(size)
    ]
    assert sum(row[1] == row[2] for row in permuted) < len(permuted) / 10
