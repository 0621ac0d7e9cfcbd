"""Parallel CSV reader with support for multiline records.

Spark's `multiLine` CSV reader assigns each file to one task, so a single large export would bottleneck
ingestion. This module reads files as text in regular blocks (file splits). The first scan summarizes each block
to resolve record boundaries. The second fetches the few lines that need special handling. All other lines are
already complete records and are returned without being shuffled or materialized.

A record is malformed (`is_broken`) if a quoted field is never closed, or if its closing quote is followed by
anything but a comma or the line end. It then consists of its first line only, and the next line starts a new record.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loanstrata.functions.csv_fields import is_blank, line_end_quote_state
from loanstrata.functions.numbers import or_zero
from loanstrata.session import small_split_settings, clone_session, with_defaults
from loanstrata.sources import storage
from loanstrata.sources.storage import FileEntry
from loanstrata.sources.tables import create_small_table

_BLOCK_KEYS = ["path", "block_start", "block_length"]

# Each line that can start or end a multiline record gets a one-letter event code. Parsed on its own, it may leave a
# quoted field open; parsed from inside one, it may close the record or fail. The codes are: opens (o), closes (c),
# both (b), fails (f), fails and reopens (r). This pattern matches the valid multiline records in a block's codes.
_VALID_RECORD_PATTERN = "(?:[br]|(?<!o)o)(o*+)[bc]"
_INCOMPLETE_RECORD_PATTERN = "(?:[br]|(?<!o)o)o*+$"


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning exports. `file_id` matches `export_names`, and `line_no` is a record's first line.

    Attributes:
        records: All headers and records: `file_id`, `line_no`, `line_text`, `is_broken`. Each action rereads the files.
        ends: Each file's header and last two records, with the number of `records` after its header.
        broken: The `file_id` and `line_no` of each malformed record.
    """

    records: DataFrame
    ends: DataFrame
    broken: DataFrame


def list_exports(spark: SparkSession, source: str) -> list[FileEntry]:
    """List the exports at `source` in natural sort order, with `export-9` before `export-10`.

    The source is one CSV file or a folder of exports. An export in a folder is either a file or a
    subfolder of part files, which each hold complete records and form one logical file in name order.
    """
    if not storage.exists(spark, source):
        raise storage.MissingDatasetError(f"The CSV source {source} does not exist")

    def natural_sort_key(entry: FileEntry) -> tuple:
        parts = re.split("([0-9]+)", entry.name)
        return [
            int(part) if index % 2 else part for index, part in enumerate(parts)
        ], entry.name

    return sorted(storage.list_entries(spark, source), key=natural_sort_key)


def export_names(spark: SparkSession, exports: Sequence[FileEntry]) -> DataFrame:
    """Return each export's 1-based `file_id`, its `file_name` and its full path as `source_file`."""
    rows = [
        (file_id, entry.name, entry.path)
        for file_id, entry in enumerate(exports, start=1)
    ]
    return create_small_table(
        spark, rows, "file_id bigint, file_name string, source_file string"
    )


def scan_exports(
    spark: SparkSession, exports: Sequence[FileEntry], sample_bytes: int | None = None
) -> CsvScan:
    """Split exports from a single folder into records, skipping blank lines.

    With `sample_bytes`, blocks starting at or after that offset are skipped, and a file's last record may be truncated.
    """
    # Pin the settings in a cloned session so every scan gets the same splits, even if executors are added or removed.
    with with_defaults(spark, small_split_settings(spark)):
        lines = _read_lines(clone_session(spark), exports, sample_bytes)
    blocks = storage.materialize(
        _annotate_blocks(_link_blocks(_summarize_blocks(lines, exports))), "csv-blocks"
    )

    line_no = F.col("position") - F.col("first_position") + F.col("first_line")
    changed_error = F.raise_error(
        F.concat("path", F.lit(" changed while it was being read"))
    )
    line_no = F.when(
        line_no.between(F.col("first_line"), F.col("last_line")), line_no
    ).otherwise(changed_error)
    numbered_lines = lines.join(blocks, _BLOCK_KEYS, "left").select(
        "file_id", line_no.alias("line_no"), "line_text"
    )

    special_lines = _find_special_lines(blocks)
    line_keys = ["file_id", "line_no"]
    text = F.array_join(
        F.sort_array(F.collect_set(F.struct("line_no", "line_text"))).line_text, "\n"
    )
    assembled = numbered_lines.join(special_lines, line_keys).groupBy(
        "file_id", F.col("record_line").alias("line_no")
    )
    assembled = assembled.agg(
        text.alias("line_text"),
        *[F.max(name).alias(name) for name in ("is_broken", "records")],
    )
    assembled = storage.materialize(_strip_carriage_return(assembled), "csv-records")
    regular_lines = numbered_lines.join(special_lines, line_keys, "left_anti").filter(
        ~is_blank(F.col("line_text"))
    )
    return CsvScan(
        records=assembled.drop("records").unionByName(
            _strip_carriage_return(regular_lines).withColumn("is_broken", F.lit(False))
        ),
        ends=assembled.dropna(subset="records"),
        broken=assembled.filter("is_broken").select(*line_keys),
    )


def _strip_carriage_return(records: DataFrame) -> DataFrame:
    text = F.col("line_text")
    stripped = F.left(text, F.length(text) - 1)
    return records.withColumn(
        "line_text", F.when(text.endswith("\r"), stripped).otherwise(text)
    )


def _read_lines(
    spark: SparkSession, exports: Sequence[FileEntry], sample_bytes: int | None
) -> DataFrame:
    paths = [storage.escape_glob(entry.path) for entry in exports]
    metadata = F.col("_metadata")
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    block_end = metadata.file_block_start + metadata.file_block_length
    is_truncated = F.lit(False)
    if sample_bytes:
        lines = lines.filter(metadata.file_block_start < sample_bytes)
        is_truncated = (block_end >= sample_bytes) & (block_end < metadata.file_size)
    return lines.select(
        metadata.file_path.alias("path"),
        metadata.file_block_start.alias("block_start"),
        metadata.file_block_length.alias("block_length"),
        is_truncated.alias("is_cut_off"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )


def _summarize_blocks(lines: DataFrame, exports: Sequence[FileEntry]) -> DataFrame:
    """Return one row per block, with the positions of its `blank` and `unsound` lines and its quote `events`.

    A close or fail event that directly follows another one has no effect and is dropped.
    """
    text = F.col("line_text")
    position = F.col("position")
    event_code = F.expr(
        "CASE inside WHEN 'closed' THEN if(alone = 'open', 'b', 'c') WHEN 'broken' THEN if(alone = 'open', 'r', 'f') "
        "ELSE if(alone = 'open', 'o', NULL) END"
    )
    encoded_name = F.element_at(
        F.split("path", "/+"), len(re.split("/+", exports[0].path))
    )
    event_filter = "i = 0 OR event.letter NOT IN ('c', 'f') OR events[i - 1].letter NOT IN ('c', 'f')"
    return (
        lines.withColumns(
            {
                "alone": line_end_quote_state(text, False),
                "inside": line_end_quote_state(text, True),
            }
        )
        .withColumn("letter", event_code)
        .groupBy(*_BLOCK_KEYS, "is_cut_off")
        .agg(
            F.count("*").alias("lines"),
            F.min(position).alias("first_position"),
            F.collect_list(F.when(is_blank(text), position)).alias("blank"),
            F.collect_list(F.when(F.col("alone") != "closed", position)).alias(
                "unsound"
            ),
            F.sort_array(
                F.collect_list(
                    F.when(F.isnotnull("letter"), F.struct(position, "letter"))
                )
            ).alias("events"),
        )
        .withColumn("events", F.expr(f"filter(events, (event, i) -> {event_filter})"))
        .withColumn(
            "file_name", F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        )
        .join(export_names(lines.sparkSession, exports), "file_name")
    )


def _mark_record_boundaries(prefix: Column, suffix: Column | None = None) -> Column:
    """Concatenate a block's event codes and mark each valid record's start and end with `<` and `>`.

    `prefix` and `suffix` are event codes that represent the preceding and following blocks.
    """
    event_codes = F.concat_ws(
        "", prefix, "events.letter", F.lit("") if suffix is None else suffix
    )
    return F.regexp_replace(event_codes, _VALID_RECORD_PATTERN, "<$1>")


def _starts_in_quotes(preceding: WindowSpec) -> Column:
    """Return whether a block starts inside a quoted field.

    Takes the last block whose end state is independent of its start state, then applies the toggles after it.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_count = F.count_if(opens & ~stays_open).over(preceding)
    baseline = F.last(
        F.when(opens == stays_open, opens.cast("int") - toggle_count), ignorenulls=True
    ).over(preceding)
    return (or_zero(baseline) + toggle_count) % 2 == 1


def _to_line_numbers(positions: str) -> Column:
    return F.expr(
        f"transform({positions}, position -> position - first_position + first_line)"
    )


def _link_blocks(blocks: DataFrame) -> DataFrame:
    """Assign line numbers and find the `spans` of the valid multiline records that overlap each block."""
    export_window = Window.partitionBy("file_id").orderBy(*_BLOCK_KEYS)
    file_window = Window.partitionBy("file_id", "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = file_window.orderBy("block_start")
    following = file_window.orderBy(F.desc("block_start"))
    open_record_start = F.get(
        "event_lines",
        F.regexp_instr(
            _mark_record_boundaries(F.col("before")), F.lit(_INCOMPLETE_RECORD_PATTERN)
        )
        - 2,
    )
    first_end_code = F.expr("get(array_remove(events.letter, 'o'), 0)")
    is_truncated = F.max("is_cut_off").over(Window.partitionBy("file_id", "path"))
    suffix = F.coalesce(
        F.last(first_end_code, ignorenulls=True).over(following),
        F.when(is_truncated, "c").otherwise("f"),
    )
    line_numbers = F.concat(
        F.array(F.last(open_record_start, ignorenulls=True).over(preceding)),
        "event_lines",
        F.array("last_line"),
    )
    starts, stops = (
        F.expr(f"filter(places, (line, i) -> marks[i] = '{marker}')") for marker in "<>"
    )
    state_prefixes = {"opens": F.lit("f"), "stays_open": F.lit("r")}
    return (
        blocks.withColumns(
            {
                name: _mark_record_boundaries(prefix).rlike(_INCOMPLETE_RECORD_PATTERN)
                for name, prefix in state_prefixes.items()
            }
        )
        .withColumn("last_line", F.sum("lines").over(export_window))
        .withColumn("first_line", F.col("last_line") - F.col("lines") + 1)
        .withColumn("event_lines", _to_line_numbers("events.position"))
        .withColumn("before", F.when(_starts_in_quotes(preceding), "r").otherwise("f"))
        .withColumns(
            {
                "marks": F.split(_mark_record_boundaries(F.col("before"), suffix), ""),
                "places": line_numbers,
            }
        )
        .withColumn("spans", F.arrays_zip(starts.alias("start"), stops.alias("stop")))
    )


def _annotate_blocks(blocks: DataFrame) -> DataFrame:
    """Add the malformed lines (`broken`) and the start lines of the export's header and last two records (`ends`)."""
    export_window = Window.partitionBy("file_id")
    continuation_lines = "filter(sequence(greatest(span.start, first_line), span.stop), line -> line > span.start)"
    first_starts = "array_except(sequence(first_line, least(last_line, first_line + size(skipped))), skipped)"
    last_starts = "array_except(sequence(last_line, greatest(first_line, last_line - size(skipped) - 1)), skipped)"
    return (
        blocks.withColumn(
            "continued",
            F.expr(f"flatten(transform(spans, span -> {continuation_lines}))"),
        )
        .withColumn("skipped", F.array_union(_to_line_numbers("blank"), "continued"))
        .withColumn("own", F.col("lines") - F.size("skipped"))
        .withColumn("through", F.sum("own").over(export_window.orderBy(*_BLOCK_KEYS)))
        .withColumn("total", F.sum("own").over(export_window))
        .select(
            *_BLOCK_KEYS,
            "file_id",
            "first_position",
            "first_line",
            "last_line",
            "spans",
            F.array_except(
                _to_line_numbers("unsound"), F.concat("continued", "spans.start")
            ).alias("broken"),
            F.concat(
                F.expr(f"slice({first_starts}, 1, int(through = own))"),
                F.expr(
                    f"slice({last_starts}, 1, int(greatest(0, 2 + through - total)))"
                ),
            ).alias("ends"),
            (F.col("total") - 1).alias("records"),
        )
    )


def _find_special_lines(blocks: DataFrame) -> DataFrame:
    """Return the lines of multiline, malformed, header and footer records, each with its `record_line`.

    A line may appear more than once.
    """

    def build_entries_sql(
        lines: str,
        record_line: str = "line",
        is_broken: bool = False,
        record_count: str = "bigint(NULL)",
    ) -> str:
        fields = f"line AS line_no, {record_line} AS record_line, {is_broken} AS is_broken, {record_count} AS records"
        return f"transform({lines}, line -> struct({fields}))"

    span_entries = build_entries_sql(
        "sequence(greatest(span.start, first_line), span.stop)",
        record_line="span.start",
    )
    array_exprs = [
        f"flatten(transform(spans, span -> {span_entries}))",
        build_entries_sql("broken", is_broken=True),
    ]
    array_exprs.append(build_entries_sql("ends", record_count="records"))
    return storage.materialize(
        blocks.select("file_id", F.inline(F.concat(*map(F.expr, array_exprs)))),
        "csv-special-lines",
    )
