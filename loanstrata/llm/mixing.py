"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source's documents are concatenated and packed into fixed-length blocks of words. The output is a sequence
of shards with one block per slot. Each shard samples its number of slots per source, a pseudorandom permutation
of the source's block indexes selects the blocks, and the blocks are joined to the slots by index. Planning
shuffles only sizes; text is not shuffled until `MixPlan.blocks` or `MixPlan.documents` is used.

All randomness comes from hashing the seed and the data, so results are deterministic regardless of partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.concurrency import before_fan_out, repartition_small_scan
from loanstrata.llm.rows import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    pack_row,
    row_key,
    unpack_row,
    sanitize_text,
)
from loanstrata.operators.joins import lookup_join
from loanstrata.operators.ordered import index_distinct_values, with_running_totals
from loanstrata.sources.storage import materialize

Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]

_SWAP_ROUNDS = 24
# Running totals and fan-outs use buckets of about this many rows, so that no task processes an entire source.
_CELL_ROWS = 256
_MAX_CELL_BITS = 20
_SOURCE_CELL_BITS = 12
# Use decimals because, unlike doubles, their sum does not depend on the order of addition.
_WEIGHT_TYPE = "decimal(30, 12)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the corpus word count, with at most `max_epochs` passes over each source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 512
    seed: int = 0


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with null last."""
    return lambda source, index: F.lit([float(value) for value in cycle])[
        (index % len(cycle)).cast("int")
    ]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without a lookup table.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - value, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


class MixPlan:
    """Sampling plan for a data mix. Building it scans the texts once.

    `weights` is either a mapping from source to weight, where missing sources get zero, or a function of a source
    and its zero-based index in code point order with null last. Null is treated as a regular source, and there
    may be as many sources as documents. Duplicate rows are counted separately, and rows with a null id are
    included. Documents without words are never sampled, and an empty input produces an empty mix.

    - `sources`: each source's `source_size` and `target`. The mix samples exactly the rounded target.
    - `slots`: the `block`, `epoch` and `length` in words for each `shard` and `slot`. Only the last block of an
      epoch or of a source's target can be shorter than `block_words`.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> None:
        self._settings = settings
        self._id_column = id_column
        self._text_column = text_column
        self._rows = pack_row(
            repartition_small_scan(docs),
            key=row_key(id_column, source_column, text_column),
        )
        row = F.col("row")
        doc_sizes = self._rows.select(
            "key",
            row[id_column].alias("id"),
            row[source_column].alias("source"),
            _source_key(row[source_column]).alias("stream"),
            F.regexp_count(sanitize_text(row[text_column]), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
        doc_sizes = materialize(doc_sizes, "mix-sizes")
        self.sources = materialize(
            _with_source_targets(_with_source_weights(doc_sizes, weights), settings),
            "mix-sources",
        )
        self._placed = materialize(_placed(doc_sizes), "mix-offsets")
        self.slots = _assign_slots(self.sources, settings)

    def usage(self) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, `target`, sampled word count (`taken`) and `source`."""
        sampled_counts = (
            self._pieces_in_slots("left")
            .groupBy("stream", "rows_before", "id", "size")
            .agg(F.sum(F.greatest("words", F.lit(0))).alias("taken"))
        )
        report = lookup_join(
            sampled_counts, self.sources, ["stream"], counted="documents"
        )
        return report.select(
            F.col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per `shard` and `slot`, with the block's `source`, `epoch` and `words`."""
        pieces = self._rows_with_pieces().select(
            "row", "pieces", self._split(WORD_PATTERN).alias("all_words")
        )
        slices = pieces.select(
            F.inline(
                F.transform(
                    "pieces",
                    lambda piece: piece.withField("words", _slice_words(piece)),
                )
            )
        )
        ordered_words = F.array_sort(F.collect_list(F.struct("size_before", "words")))[
            "words"
        ]
        return slices.groupBy("shard", "slot", "source", "epoch").agg(
            F.flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with its text reduced to the sampled words."""
        text = F.col("row")[self._text_column]
        by_epoch = self._rows_with_pieces().select(
            "*", F.explode(F.array_distinct("pieces.epoch")).alias("epoch")
        )
        epoch_rows = by_epoch.select(
            "row",
            F.filter("pieces", lambda piece: piece.epoch == F.col("epoch")).alias(
                "pieces"
            ),
        )
        is_complete = (
            F.aggregate("pieces.words", F.lit(0).cast("long"), lambda acc, x: acc + x)
            == F.col("pieces")[0]["size"]
        )

        def join_sampled_words(words: Column) -> Column:
            return F.array_join(
                F.flatten(
                    F.transform("pieces", lambda piece: _slice_words(piece, words))
                ),
                "",
            )

        partial_text = F.transform(
            F.array(self._split(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*")),
            join_sampled_words,
        )[0]
        return unpack_row(
            epoch_rows,
            {self._text_column: F.when(is_complete, text).otherwise(partial_text)},
        )

    def _split(self, pattern: str) -> Column:
        return F.regexp_extract_all(
            sanitize_text(F.col("row")[self._text_column]), F.lit(pattern), 0
        )

    def _pieces_in_slots(self, how: str) -> DataFrame:
        """Split documents at block boundaries and join each piece to every slot assigned to its block."""
        block_size = self._settings.block_words
        start = F.col("size_before")
        end = F.col("size_before") + F.col("size")
        block_ids = F.sequence(
            _div(start, block_size), _div(F.greatest(start, end - 1), block_size)
        )
        pieces = self._placed.withColumn("block", F.explode(block_ids)).join(
            self.slots, ["stream", "block"], how
        )
        piece_start = F.greatest(start, F.col("block") * block_size)
        piece_end = F.least(
            end, F.col("block") * block_size + F.coalesce("length", F.lit(0))
        )
        return pieces.withColumns(
            {"first_word": piece_start - start, "words": piece_end - piece_start}
        )

    def _rows_with_pieces(self) -> DataFrame:
        """Return each sampled row with its sorted pieces. Rows with the same key share one representative row."""
        piece = F.struct(
            "first_word",
            "words",
            "epoch",
            "shard",
            "slot",
            "source",
            "size",
            "size_before",
        )
        sampled = self._pieces_in_slots("inner").filter("words > 0")
        pieces = sampled.groupBy("key", "rows_before").agg(
            F.array_sort(F.collect_list(piece)).alias("pieces")
        )
        tiebreaker = F.to_json(F.col("row").dropFields(self._text_column))
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        return (
            self._rows.repartition("key")
            .withColumn("copy", row_number)
            .filter("copy = 1")
            .join(pieces, "key")
        )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)


def _range(count: Column) -> Column:
    """Explode into one row per integer from 0 to `count` - 1. `count` must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _slice_words(piece: Column, words: Column | str = "all_words") -> Column:
    return F.slice(words, (piece.first_word + 1).cast("int"), piece.words.cast("int"))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the sort order of sources, with the null source last."""
    return F.coalesce(F.concat(F.lit("named:"), source), F.lit("unnamed"))


def _with_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Materialize one row per source, with its `source_size`, number of `documents` and `weight`."""
    sources = doc_sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source = F.col("source")
    if callable(weights):
        sources = materialize(sources, "mix-totals")
        sources = sources.join(
            index_distinct_values(sources, [], "stream", "place"), "stream"
        )
        weight = weights(source, F.col("place"))
    elif any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    else:
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    return materialize(
        sources.withColumn("weight", weight.cast(_WEIGHT_TYPE)).drop("place"),
        "mix-weights",
    )


def _words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Compute the number of words allocated per unit of weight to sources below their epoch cap.

    Sources reach their caps in order of size-to-weight ratio. Capping each prefix of that order gives a candidate
    rate for the remaining sources, and the correct rate is the maximum of these (water-filling).
    """
    ratio = F.coalesce(
        F.try_divide("source_size", F.col("weight").cast("double")), F.lit(math.inf)
    ).alias("ratio")
    by_ratio = sources.groupBy(ratio).agg(
        F.sum("source_size").alias("words"), F.sum("weight").alias("weight")
    )
    running_totals = with_running_totals(
        by_ratio, [], -F.col("ratio"), ["words", "weight"]
    )
    capped_words = F.col("words_total") - F.col("words_before") - F.col("words")
    remaining_budget = (
        F.col("words_total") * float(settings.share)
        - capped_words * settings.max_epochs
    )
    rate = F.try_divide(remaining_budget, F.col("weight_before") + F.col("weight"))
    return running_totals.agg(F.max(rate)).first()[0] or 0.0


def _with_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's target word count, the number of slots it needs (`tickets`) and their running total."""
    size = F.col("source_size")
    target_words = F.col("target_words")
    divisor = F.greatest(size, F.lit(1))
    epoch_blocks = _ceil_div(size, settings.block_words)
    uncapped_target = F.col("weight").cast("double") * _words_per_weight(
        sources, settings
    )
    targets = (
        sources.withColumn(
            "target",
            F.least((size * settings.max_epochs).cast("double"), uncapped_target),
        )
        .withColumn("target_words", F.round("target").cast("long"))
        .withColumn(
            "tickets",
            _div(target_words, divisor) * epoch_blocks
            + _ceil_div(target_words % divisor, settings.block_words),
        )
    )
    bucket = F.shiftright(F.xxhash64("stream"), 64 - _SOURCE_CELL_BITS)
    return with_running_totals(targets, [], F.col("stream"), ["tickets"], bucket)


def _placed(doc_sizes: DataFrame) -> DataFrame:
    """Order each source's documents by hash and compute their row and word offsets."""
    bucket_bits = min(
        _MAX_CELL_BITS, max(1, (doc_sizes.count() // _CELL_ROWS).bit_length())
    )
    bucket = F.shiftright(F.xxhash64("key"), 64 - bucket_bits)
    offsets = with_running_totals(
        doc_sizes.withColumn("rows", F.lit(1)),
        ["stream"],
        F.col("key"),
        ["size", "rows"],
        bucket,
    )
    return offsets.select(
        "stream", "key", "id", "source", "size", "size_before", "rows_before"
    )


def _allocate_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the number of slots allocated to each source in each shard.

    Randomly permuting all slots makes the per-shard counts multinomial draws, conditioned on each source
    receiving exactly its quota across all shards. Without that condition a small source would miss its target.
    """
    chunks = sources.filter("tickets > 0").withColumn(
        "run", _range(_ceil_div(F.col("tickets"), _CELL_ROWS))
    )
    offset = F.col("run") * _CELL_ROWS
    slots = before_fan_out(chunks).withColumn(
        "step", _range(F.least(F.col("tickets") - offset, F.lit(_CELL_ROWS)))
    )
    position = permute_index(
        F.col("tickets_before") + offset + F.col("step"),
        F.col("tickets_total"),
        F.lit(settings.seed),
    )
    shard = _div(position, settings.shard_blocks).alias("shard")
    return slots.groupBy("stream", "source_size", "target_words", shard).agg(
        F.count("*").alias("draws")
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Number each source's draws across shards and map them to blocks, using one permutation per epoch.

    A source's trailing partial block stays last in each epoch, so that every draw's word offset is known.
    """
    counts = materialize(_allocate_shard_counts(sources, settings), "mix-counts")
    shard_window = Window.partitionBy("shard").orderBy("stream")
    full_shard_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    draws = (
        with_running_totals(
            counts, ["stream"], F.col("shard"), ["draws"], _div("shard", _CELL_ROWS)
        )
        .withColumn("first_slot", F.sum("draws").over(shard_window) - F.col("draws"))
        .withColumn("shard_slots", F.sum("draws").over(full_shard_window))
    )
    block_size = settings.block_words
    size = F.col("source_size")
    seed = F.lit(settings.seed)
    draw = F.col("draws_before") + F.col("step")
    epoch_blocks = _ceil_div(size, block_size)
    full_blocks = _div(size, block_size)
    epoch = _div(draw, epoch_blocks)
    position = draw % epoch_blocks
    permuted_block = permute_index(
        position, full_blocks, F.xxhash64(seed, "stream", epoch)
    )
    slot = permute_index(
        F.col("first_slot") + F.col("step"),
        F.col("shard_slots"),
        F.xxhash64(seed, "shard"),
    )
    return (
        before_fan_out(draws)
        .withColumn("step", _range(F.col("draws")))
        .select(
            "shard",
            slot.alias("slot"),
            "stream",
            epoch.alias("epoch"),
            F.when(position < full_blocks, permuted_block)
            .otherwise(position)
            .alias("block"),
            F.least(
                F.lit(block_size),
                F.least(size, F.col("target_words") - epoch * size)
                - position * block_size,
            ).alias("length"),
        )
    )
