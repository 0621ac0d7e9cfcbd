"""Queries that run each corpus operator on a data directory with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.llm import (
    html_text,
    licenses,
    line_rules,
    mixing,
    near_duplicates,
    repeats,
    secrets,
    sentence_pieces,
)
from loanstrata.llm.piece_model import PieceModel
from loanstrata.llm.quality_model import QualityModel
from loanstrata.llm.top_k import quantize, top_inner_products
from loanstrata.sources.tables import table_path

SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])
REPEAT_SETTINGS = repeats.RepeatSettings(report_words=51)
QUALITY_THRESHOLD = 0.7
TOKENIZER = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source`, `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mixing.MixPlan(
        read_documents(spark, data_dir).select("doc_id", "text", "source"),
        SOURCE_WEIGHTS,
    ).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with vectors quantized to steps of 1/64."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicates.near_duplicate_groups(_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as duplicate passages of 400+ bytes, with a digest of the remainder.

    The last two columns report passages of over 50 words shared with another document, whether or not they are removed.
    """

    def sum_span_lengths(spans_column: str) -> Column:
        return F.aggregate(
            spans_column,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        )

    return repeats.remove_repeats(_texts(spark, data_dir), REPEAT_SETTINGS).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        sum_span_lengths("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
        sum_span_lengths("shared_spans").alias("n_shared_words"),
        (F.size("shared_spans") > 0).alias("has_shared_passage"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    extracted = html_text.extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions and, separately, the positions of base phrase matches."""
    scanned = licenses.scan_licenses(_texts(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection.is_base)
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are excluded from quality model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the `docs` covered by the `labels` table, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return QualityModel.fit(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = _texts(spark, data_dir)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = fit_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest for the three base rules."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*names))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    base_kinds = [rule.name for rule in secrets.BASE_SECRET_RULES]
    return secrets.scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ],
        _sha256(format_findings(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it is retained after line-level cleaning."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = line_rules.apply_line_rules(_texts(spark, data_dir))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_share"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return sentence_pieces.round_trip(
        _texts(spark, data_dir), PieceModel.load(TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )
