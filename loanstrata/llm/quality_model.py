"""Document quality classifier that scores all passages and learns an attention weight for each.

Labels exist only at the document level. Each document is a bag of passages (`passages`), pooled into a single
representation by gated attention (`attention`), so one low-quality passage can determine the score of a long text.
The model is trained on a bounded sample; scoring is a single pass over the corpus with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm import attention
from loanstrata.llm.passages import NUM_FEATURES, extract_passage_features
from loanstrata.llm.rows import sanitize_text, with_struct_fields
from loanstrata.llm.workers import get_offsets, chunked_udf
from loanstrata.sources.storage import materialize


@dataclass(frozen=True)
class TrainingSettings:
    """Training samples at most `sample_documents` whole labelled documents and `sample_passages` passages in total."""

    sample_documents: int = 12_000
    sample_passages: int = 250_000
    passage_words: int = 64
    steps: int = 600
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Network weights, plus the mean and scale used to standardise passage features."""

    weights: attention.Weights
    centre: np.ndarray
    scale: np.ndarray
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "QualityModel":
        """Train on documents labelled 0 or 1. Ids are used only as the join key and for sampling.

        Other labels, null ids and labels with no matching document are ignored. Duplicate ids collapse to one
        example with the mean label and the minimum text. If the examples contain only one class, every document
        gets that label as its score; with no examples, nothing is known to be low quality, so the score is 1.
        """
        texts = docs.select(
            F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        doc_labels = labels.select(
            F.col(id_column).alias("id"),
            F.col(label_column).cast("double").alias("label"),
        )
        bags, targets = _collect_training_sample(
            texts, doc_labels.filter("label IN (0, 1)"), settings
        )
        if targets.all() or not targets.any():
            weights = attention.init_weights(
                NUM_FEATURES, np.random.default_rng(settings.seed)
            )
            weights = {name: np.zeros_like(value) for name, value in weights.items()}
            weights["output_bias"] += np.inf if targets.all() else -np.inf
            return cls(
                weights,
                np.zeros(NUM_FEATURES),
                np.ones(NUM_FEATURES),
                settings.passage_words,
            )
        features = np.concatenate(bags)
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + np.float32(0.05)
        weights = attention.train(
            [(bag - centre) / scale for bag in bags],
            targets,
            settings.steps,
            settings.seed,
        )
        return cls(weights, centre, scale, settings.passage_words)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score` (the probability of label 1) and `attention` (the weight of each passage, in order).

        Both depend only on the text. A text with no words is scored as a single empty passage.
        """
        return with_struct_fields(
            repartition_small_scan(docs), self._judge(docs)(sanitize_text(text_column))
        )

    def keep_good(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(
            self._judge(docs)(sanitize_text(text_column))["score"] >= threshold
        )

    def _judge(self, docs: DataFrame):
        def score_batch(texts: pa.Array) -> pa.Array:
            features, counts = extract_passage_features(texts, self.passage_words)
            result = attention.forward(
                self.weights, (features - self.centre) / self.scale, counts
            )
            # Round off floating-point noise, which depends on a text's position in the matrix products.
            columns = [
                pa.array(result.probability.round(9)),
                _to_list_array(result.attention, counts),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "attention"])

        return chunked_udf(
            docs.sparkSession, score_batch, "score double, attention array<float>"
        )


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.float32))


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect feature bags and labels for the documents that fit the sample limits, taken in id hash order."""

    def featurize_batch(batch: pa.Array) -> pa.Array:
        features, counts = extract_passage_features(batch, settings.passage_words)
        return _to_list_array(features.ravel(), counts * NUM_FEATURES)

    sample_key = F.xxhash64(F.lit(settings.seed), "id").alias("draw")
    matched_labels = (
        labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(sample_key).limit(settings.sample_documents)
    )
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    bag = chunked_udf(texts.sparkSession, featurize_batch, "array<float>")("text")
    examples = materialize(
        sample.select(sample_key, "label", bag.alias("bag")), "quality-examples"
    )

    remaining_capacity = settings.sample_passages * NUM_FEATURES
    excluded_keys = []
    for example_key, size in sorted(examples.select("draw", F.size("bag")).collect()):
        if size <= remaining_capacity:
            remaining_capacity -= size
        else:
            excluded_keys.append(example_key)
    table = (
        examples.filter(~F.col("draw").isin(excluded_keys)).toArrow().sort_by("draw")
    )
    if not table.num_rows:
        return [], np.zeros(0)
    bags = table["bag"].combine_chunks()
    feature_matrix = bags.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    return (
        np.split(feature_matrix, get_offsets(bags)[1:-1] // NUM_FEATURES),
        table["label"].to_numpy(),
    )
