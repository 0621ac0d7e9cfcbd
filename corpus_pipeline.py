"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the document schema. `sf_dir` is the input table directory, from which the first stage reads its labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.llm import mixing, near_duplicates, queries, secrets, sentence_pieces
from loanstrata.llm.piece_model import PieceModel
from loanstrata.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return queries.fit_quality_model(docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials but keep their documents, since the remaining text is still useful for training."""
    return _with_char_count(secrets.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source meets its target word count."""
    return _with_char_count(mixing.MixPlan(docs, queries.SOURCE_WEIGHTS).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether the encode/decode round trip is lossless."""
    tokenized_df = sentence_pieces.round_trip(docs, PieceModel.load(queries.TOKENIZER))
    lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    return tokenized_df.select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        lossless,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
