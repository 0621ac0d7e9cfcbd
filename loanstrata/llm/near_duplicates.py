"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Compute all signatures in one scan, and keep one representative of each set of exact duplicates.
2. Bucket texts that match in a band, with the smallest id as the bucket's leader. Buckets with the same leader
   form a *candidate group*, so that texts which collide in many bands are compared once.
3. Verify each candidate group on full shingle sets, in blocks of bounded size. Each block returns a spanning
   forest rather than all matching pairs.
4. In groups with multiple blocks, look for cross-block edges. Prune texts that share too few shingles with other
   components to have such an edge, and compare the rest against every block that could contain a match.

Only banding is probabilistic: by default, the false negative rate for a pair at the threshold is one in four million.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm import shingles
from loanstrata.llm.components import connected_components
from loanstrata.llm.rows import with_shuffle_hint, pack_row, unpack_row, sanitize_text
from loanstrata.llm.workers import chunked_udf
from loanstrata.operators.joins import lookup_join
from loanstrata.sources.storage import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    `block_texts` and `block_shingles` are approximate limits on block size; neither affects the result.
    """

    width: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 4
    seed: int = 0
    block_texts: int = 512
    block_shingles: int = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with its id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Ids must be
    integers. Texts without words never match. Rows with a null id never match either, and are kept with a null
    component. Edges connect ids, so rows that share an id are never treated as duplicates of each other.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    signatures = materialize(
        _with_lsh_buckets(repartition_small_scan(texts), settings), "signatures"
    )
    dedup_aggs = [
        "min(node) AS node",
        "count(*) AS n",
        "first(size) AS size",
        "first(buckets) AS buckets",
    ]
    distinct_texts = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(*map(F.expr, dedup_aggs))
    )
    distinct_texts = materialize(distinct_texts, "different-texts")
    exact_duplicates = materialize(
        distinct_texts.filter("n > 1").selectExpr("digest", "node AS first", "n"),
        "copies",
    )
    rows = lookup_join(
        signatures.drop("buckets"), exact_duplicates, ["digest"], "left", counted="n"
    )
    rows = rows.withColumn("first", F.coalesce("first", "node"))

    members = materialize(_build_candidate_groups(distinct_texts), "neighbourhoods")
    components = _verified_components(members, texts, settings).withColumnRenamed(
        "node", "first"
    )
    labelled = lookup_join(
        rows.select("node", "size", "first"), components, ["first"], "left"
    )
    component = F.coalesce("component", "first")
    return labelled.select(
        F.col("node").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows whose ids `near_duplicate_groups` marks as duplicates."""
    groups = near_duplicate_groups(docs, settings, id_column, text_column)
    duplicate_ids = materialize(
        groups.filter(~F.col("kept")).select(F.col(id_column).alias("node")),
        "near-copies",
    )
    return unpack_row(
        pack_row(docs, node=F.col(id_column)).join(
            with_shuffle_hint(duplicate_ids), "node", "left_anti"
        ),
        {},
    )


def _with_lsh_buckets(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each row's shingle set `size`, LSH `buckets` and text `digest` (null if the row cannot match)."""

    def compute_signatures(batch: pa.Array) -> pa.Array:
        shingle_sets = shingles.hash_shingles(batch, settings.width)
        minhashes = shingles.minhash_signatures(
            shingle_sets, settings.bands * settings.band_rows, settings.seed
        )
        buckets = pa.array(
            list(shingles.band_keys(minhashes, settings.bands)), pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, shingle_sets), pa.int64()), buckets], ["size", "buckets"]
        )

    signature = chunked_udf(
        texts.sparkSession, compute_signatures, "size long, buckets array<long>"
    )("text")
    signatures = texts.select(
        "node", F.unhex(F.md5("text")).alias("digest"), signature.alias("signature")
    )
    can_match = F.col("node").isNotNull() & (F.col("signature.size") > 0)
    return signatures.select(
        "node", F.when(can_match, F.col("digest")).alias("digest"), "signature.*"
    )


def _build_candidate_groups(distinct_texts: DataFrame) -> DataFrame:
    """Pair each `leader` with every `node` in its buckets, including itself, and that node's `size`."""
    entries = distinct_texts.select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("entries")
    )
    shared_buckets = materialize(buckets.filter("entries > 1"), "buckets")
    members = lookup_join(entries, shared_buckets, ["bucket"], counted="entries")
    return members.groupBy("leader", "node").agg(F.min("size").alias("size"))


def _verified_components(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    candidate_texts = texts.join(
        with_shuffle_hint(members.select("node")), "node", "left_semi"
    )
    texts = with_shuffle_hint(
        materialize(candidate_texts.distinct(), "candidate-texts")
    )
    sizes = members.groupBy("leader").agg(
        F.count("*").alias("members"), _required_block_count(settings).alias("blocks")
    )
    large_groups = materialize(sizes.filter("blocks > 1"), "crowded")

    n_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("node") == F.col("leader"), _index_range(n_blocks)
    ).otherwise(F.array(_hash_block_id(n_blocks)))
    with_counts = lookup_join(
        members, large_groups, ["leader"], "left", counted="members"
    )
    edges = _find_intra_block_edges(
        with_counts.select("leader", "node", F.explode(block_ids).alias("block")),
        texts,
        settings,
    )
    components = connected_components(edges)
    if large_groups.isEmpty():
        return components

    large_group_members = lookup_join(
        members, large_groups, ["leader"], "left_semi", counted="members"
    ).join(components, "node", "left")
    large_group_members = materialize(
        large_group_members.withColumn("component", F.coalesce("component", "node")),
        "crowds",
    )
    candidates = materialize(
        _filter_cross_component_candidates(large_group_members, texts, settings),
        "undecided",
    )
    cross_block_edges = _find_intra_block_edges(
        _assign_block_pairs(candidates, settings), texts, settings
    )
    return connected_components(
        components.toDF("a", "b").unionByName(cross_block_edges)
    )


def _required_block_count(settings: NearDuplicateSettings) -> Column:
    """Build an aggregate for the number of blocks a group needs. A block always fits two texts, however long."""
    block_fraction = F.greatest(
        F.col("size") / settings.block_shingles, F.lit(1 / settings.block_texts)
    )
    return F.ceil(
        F.sum(F.least(block_fraction, F.lit(0.5)).cast("decimal(20, 9)"))
    ).cast("long")


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _find_intra_block_edges(
    blocks: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def build_spanning_forest(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        roots = nodes[
            shingles.group_by_similarity(
                block["text"].combine_chunks(), settings.width, settings.percent
            )
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    return (
        blocks.join(texts, "node")
        .groupBy("leader", "block")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )


def _filter_cross_component_candidates(
    group_members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep members that share enough shingles with other components to match one, adding that count as `shared`.

    This prunes texts that only have a passage in common, and near-duplicate clusters that are already complete.
    """

    def hash_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = shingles.hash_shingles(batch, settings.width)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    shingle = F.explode(
        chunked_udf(texts.sparkSession, hash_batch, "array<long>")("text")
    ).alias("shingle")
    nodes = group_members.groupBy("node").agg(F.min("component").alias("component"))
    node_shingles = materialize(
        nodes.join(texts, "node").select("node", "component", shingle), "crowd-shingles"
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS mixed"), F.expr("count(*) AS n")
    )
    shared_shingles = materialize(
        shingle_stats.filter("mixed").drop("mixed"), "crossing-shingles"
    )
    shared_counts = (
        lookup_join(
            node_shingles, shared_shingles, ["shingle"], "left_semi", counted="n"
        )
        .groupBy("node")
        .count()
    )
    members = group_members.join(shared_counts.toDF("node", "shared"), "node")
    return members.filter(100 * F.col("shared") >= settings.percent * F.col("size"))


def _assign_block_pairs(
    candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign members to block pairs, so that any two that could connect different components are compared.

    Members that share too few shingles to match even the smallest text in their candidate group are pruned. The
    group's largest component gets dedicated blocks, which do not need to be compared with each other.
    """
    min_sizes = candidates.groupBy("leader").agg(
        F.min("size").alias("smallest"), F.count("*").alias("members")
    )
    members = lookup_join(
        candidates, materialize(min_sizes, "smallest"), ["leader"], counted="members"
    )
    members = members.filter(
        (100 + settings.percent) * F.col("shared")
        >= settings.percent * F.expr("size + smallest")
    )

    component_sizes = members.groupBy("leader", "component").agg(
        F.count("*").alias("members")
    )
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("members", "component"))["component"].alias("largest")
    )
    members = lookup_join(
        members.drop("shared", "smallest", "members"),
        materialize(largest, "largest"),
        ["leader"],
    )
    members = materialize(
        members.withColumn("is_main", F.col("component") == F.col("largest")), "pairing"
    )

    block_counts = (
        members.groupBy("leader")
        .pivot("is_main", [False, True])
        .agg(_required_block_count(settings))
    )
    block_counts = materialize(
        block_counts.toDF("leader", "others", "mains").dropna(), "pairing-blocks"
    )
    is_main = F.col("is_main")
    n_other_blocks = F.col("others")
    n_main_blocks = F.col("mains")
    block_id = F.when(
        is_main, n_other_blocks + _hash_block_id(n_main_blocks)
    ).otherwise(_hash_block_id(n_other_blocks))
    partner_id = F.explode(
        _index_range(
            F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
        )
    )
    paired = (
        lookup_join(members, block_counts, ["leader"])
        .withColumn("own", block_id)
        .withColumn("partner", partner_id)
    )
    pair_id = F.shiftleft(F.least("own", "partner"), 32) + F.greatest("own", "partner")
    return paired.select("leader", "node", pair_id.alias("block"))
