"""Exact top-k maximum inner product search.

Vectors are hash-partitioned into shards, and each task searches one shard's ball tree for one block of queries.
Shards are searched in waves that grow eightfold. Each wave uses a query's k-th best score from earlier waves as a
lower bound, so it can prune from the first node and returns only hits that could still enter the top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.llm import ball_tree
from loanstrata.llm.workers import ship_library
from loanstrata.sources.storage import materialize

_WAVE_GROWTH = 8


@dataclass(frozen=True)
class SearchSettings:
    """Performance settings that do not affect the result.

    Each task holds about `shard_rows` vectors and `block_queries` queries.
    """

    shard_rows: int = 16_384
    block_queries: int = 4_096
    leaf_size: int = 256


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(`scale` * x); null if the vector or any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, 1-based `rank`, the candidate id and `score`.

    Both inputs hold integer ids and vectors. Ties go to the smaller id, and a query never matches its own id.
    Rows with a null id, vector or component are ignored. Shorter vectors are zero-padded, and scores saturate
    at the limits of the 64-bit range. Duplicate candidates are ranked separately; queries are deduplicated by
    id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    query_df = (
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = materialize(query_df, "queries")
    candidate_df = materialize(
        _filter_valid_vectors(candidates, id_column, vector_column), "vectors"
    )
    num_blocks = max(1, math.ceil(query_df.count() / settings.block_queries))
    num_shards = max(1, math.ceil(candidate_df.count() / settings.shard_rows))
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    candidate_df = candidate_df.withColumn(
        "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(num_shards)).cast("int")
    )

    top_hits = _rank_top_k(
        _search_wave(
            query_df.withColumn("floor", F.lit(None)),
            candidate_df,
            range(1),
            num_blocks,
            k,
            settings,
        ),
        k,
    )
    next_shard = 1
    while next_shard < num_shards:
        top_hits = materialize(top_hits, "best-so-far")
        wave = range(next_shard, min(num_shards, next_shard * _WAVE_GROWTH))
        lower_bounds = top_hits.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        hits = _search_wave(
            query_df.join(lower_bounds, "id", "left"),
            candidate_df,
            wave,
            num_blocks,
            k,
            settings,
        )
        top_hits = _rank_top_k(top_hits.drop("rank").unionByName(hits), k)
        next_shard = wave.stop
    return top_hits.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vector_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_wave(
    query_df: DataFrame,
    candidate_df: DataFrame,
    wave: range,
    num_blocks: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Cogroup every query block with every shard in the wave and search each pair."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        top_hits = ball_tree.TopKHits(block["floor"].to_numpy(), k)
        query_ids = block["id"].to_numpy()
        if block.num_rows and shard.num_rows:
            queries, vectors = _to_matrices(
                block["vector"].combine_chunks(), shard["vector"].combine_chunks()
            )
            tree = ball_tree.Ball.around(
                vectors, np.arange(len(vectors)), settings.leaf_size
            )
            ball_tree.search(
                tree, shard["id"].to_numpy(), vectors, query_ids, queries, top_hits
            )
        indices = np.nonzero(top_hits.filled)
        return pa.table(
            {
                "query_id": query_ids[indices[0]],
                "id": top_hits.ids[indices],
                "score": top_hits.scores[indices],
            }
        )

    lower_bound = F.coalesce(F.col("floor").cast("long"), F.lit(ball_tree.LOWEST))
    shard_ids = F.explode(F.sequence(F.lit(wave.start), F.lit(wave.stop - 1)))
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    left = query_df.withColumn("floor", lower_bound).withColumn("shard", shard_ids)
    right = candidate_df.filter(
        F.col("shard").between(wave.start, wave.stop - 1)
    ).withColumn("block", block_ids)
    cogrouped = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    return cogrouped.applyInArrow(search_shard, "query_id long, id long, score long")


def _to_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert numeric list arrays to matrices, zero-padded to a common width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(length.max() for length in lengths)
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return matrices
