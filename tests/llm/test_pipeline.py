from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanstrata.llm import queries
from loanstrata.sources.storage import materialize
from tests.llm import plain
from tests.support import get_data_dir


def count_words_by_source(rows) -> Counter:
    return Counter(row.source for row in rows for _ in plain.words(row.text))


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = get_data_dir("sf0.001")
    docs_df = queries.read_documents(spark, data_dir)
    edge_cases_df = docs_df.filter("doc_id < 12").selectExpr(
        "if(doc_id % 2 = 0, doc_id, NULL)",
        "if(doc_id % 3 = 0, NULL, text)",
        "NULL AS lang",
        "if(doc_id < 6, source, NULL)",
        "NULL AS n_chars",
    )
    # Dummy password, used only for this test.
    text_with_secret = F.when(
        F.col("doc_id") % 10 == 5, F.concat(F.lit("password=madeup "), "text")
    ).otherwise(F.col("text"))
    docs_df = docs_df.withColumn("text", text_with_secret).union(edge_cases_df)
    stage_outputs = []
    schema = docs_df.dtypes
    input_count = docs_df.count()
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, tokenized = stage_outputs

    assert 0.75 * input_count < len(filtered) < 0.95 * input_count
    groups = plain.near_duplicate_groups(
        {
            row.doc_id: row.text
            for row in filtered
            if row.doc_id is not None and row.text
        }
    )
    assert {row.doc_id for row in deduplicated} - {None} == {
        doc_id for doc_id, _, _, is_retained in groups if is_retained
    }
    assert len(redacted) == len(deduplicated) < len(filtered)
    assert any(plain.reference_secret_scan(row.text)[0] for row in deduplicated)
    assert not any(sum(plain.reference_secret_scan(row.text)[:3]) for row in redacted)
    assert count_words_by_source(mixed) == pytest.approx(
        plain.mix_targets(count_words_by_source(redacted)), abs=0.5
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in tokenized)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.source_mix,
        queries.secret_spans,
    ],
)
def test_empty_input_produces_empty_output(spark, tmp_path, job):
    for table_name in ("documents", "labels"):
        empty_df = spark.read.parquet(
            f"{get_data_dir('sf0.001')}/{table_name}.parquet"
        ).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert job(spark, str(tmp_path)).isEmpty()
