import numpy as np
import pytest
from pyspark.sql import functions as F

from loanstrata.llm import attention, quality_model, queries
from loanstrata.llm.quality_model import QualityModel, TrainingSettings
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_passage(text: str, passage_index: int) -> str:
    """Append noise symbols to every word of the 64-word passage at `passage_index`."""
    return " ".join(
        word + "#$%" * (i // 64 == passage_index) for i, word in enumerate(text.split())
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, rng)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(weight_overrides: attention.Weights) -> float:
        probability = attention.forward(
            weights | weight_overrides, instances, bag_sizes
        ).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_meets_held_out_accuracy_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    held_out = [
        label
        for label in plain.load_sample_rows("labels", "sf0.01")
        if scores[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.92
    )

    queries.read_documents(spark, data_dir).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert set(queries.quality_scores(spark, str(tmp_path)).collect()) == set(
        scores.values()
    )


def test_attention_identifies_corrupted_passage_at_end_of_long_text(spark):
    rows = [
        (
            doc_id,
            corrupt_passage(
                plain.generate_prose(doc_id, 640),
                -1 if doc_id % 2 else doc_id // 2 % 10,
            ),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = QualityModel.fit(
        plain.documents(spark, rows + rows[:2]),
        create_small_table(spark, labels, LABELS_SCHEMA),
    )
    long_text = plain.generate_prose(500, 64 * 40)
    texts = [long_text, corrupt_passage(long_text, 39), *plain.EDGE_CASE_TEXTS]
    docs_df = plain.with_clashing_columns(
        plain.documents(spark, enumerate(texts))
    ).withColumn("score", F.lit("old"))
    clean_row, corrupted_row, null_row, empty_row, *other_rows = (
        model.score(docs_df).orderBy("doc_id").collect()
    )
    assert (
        corrupted_row.score < 0.5 < clean_row.score
        and np.argmax(corrupted_row.attention) == 39
    )
    assert null_row.score == empty_row.score and all(
        0 <= row.score <= 1 for row in [null_row, *other_rows]
    )
    assert model.keep_good(docs_df, 0.5).filter("doc_id < 2").select(
        "doc_id", "score"
    ).collect() == [(0, "old")]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = plain.documents(spark, [(1, "some words"), (2, None)])
    model = QualityModel.fit(docs_df, create_small_table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [score, score]


def test_training_sample_respects_document_and_passage_limits(spark):
    rows = [
        (doc_id, plain.generate_prose(doc_id, 64 if doc_id % 5 else 6400))
        for doc_id in range(40)
    ]
    texts_df = plain.documents(spark, rows).toDF("id", "text")
    settings = TrainingSettings(sample_documents=30, sample_passages=140)
    bags, _ = quality_model._collect_training_sample(
        texts_df, texts_df.selectExpr("id", "1.0d AS label"), settings
    )
    assert 20 < len(bags) < 30 and 100 < sum(map(len, bags)) <= 140
