"""Read feed folders that contain one CSV file, ``<table>.txt``, per table.

``<table>.txt`` may also be a directory of part files, each with a header, which is how tables are
exported. The parts are treated as one file, ordered by file name.

Spark's CSV source can either split a file or handle quoted line breaks, and does not expose record
order. A load needs all three, so the files are scanned as text lines in parallel and staged once.
Multiline records are merged afterwards, only for the tables that contain them.
"""

from __future__ import annotations

import logging
import time
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from signalbox.files import HadoopDirectory
from signalbox.functions import csv_text
from signalbox.limits import max_group_rows
from signalbox.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    last_known,
    next_row,
    sum_before,
)
from signalbox.operators.relational import union_all
from signalbox.schema import TABLES
from signalbox.scratch import materialize
from signalbox.sources import records

logger = logging.getLogger(__name__)


class FeedRejected(ValueError):
    """Raised when a feed folder has an invalid header or is missing a required value."""


@dataclass(frozen=True)
class ParsedFeed:
    """The result of parsing and validating a feed folder.

    Attributes:
        records: Each table's records, mapped to its columns; ``line_no`` increases in file order.
        row_counts: Record count of each non-empty table.
        faults: Validation errors that prevent loading; empty if the feed is valid.
        seconds: Elapsed time to parse and validate the files, which are read in parallel.
    """

    records: Mapping[str, DataFrame]
    row_counts: Counter[str]
    faults: list[str]
    seconds: float

    def tables(
        self, delivery_no: int = 1, row_id_offset: int = 0
    ) -> dict[str, DataFrame]:
        """Return typed DataFrames for all ten tables, with row ids increasing in file order.

        Raises:
            FeedRejected: If validation failed. The message lists the invalid tables and columns.
        """
        if self.faults:
            raise FeedRejected("; ".join(self.faults))
        return {
            name: records.typed_records(self.records[name], spec).select(
                (col("line_no") + row_id_offset).alias("row_id"),
                lit(delivery_no).cast("bigint").alias("delivery_no"),
                *spec.columns,
            )
            for name, spec in TABLES.items()
        }


def read_feed_folder(spark: SparkSession, path: str) -> ParsedFeed:
    """Parse and validate a feed folder. Missing and empty files are not errors."""
    start_time = time.monotonic()
    # Input splits depend on the executors available at scan time, so scan the files only once.
    # Each file's lines stay contiguous, so Parquet statistics can prune by table without a sort.
    staged = materialize(_scan_lines(spark, HadoopDirectory(spark, path)))
    splits = materialize(_describe_splits(staged))
    lines = staged.join(splits.drop("table_name"), ["file", "split"])
    lines = lines.withColumn("line_no", col("scan_id") + col("offset"))

    quote_aggs = (F.sum(name).alias(name) for name in ("opening_lines", "quoted_lines"))
    layouts = splits.groupBy("table_name", "headers").agg(*quote_aggs).collect()
    multiline_tables = {layout.table_name for layout in layouts if layout.opening_lines}
    is_multiline_table = (
        col("table_name").isin(*multiline_tables) if multiline_tables else lit(False)
    )
    records_by_multiline = {False: _bind_records(lines.filter(~is_multiline_table))}
    if multiline_tables:
        quoted_line_count = sum(
            layout.quoted_lines
            for layout in layouts
            if layout.table_name in multiline_tables
        )
        merged = _merge_multiline_records(
            lines.filter(is_multiline_table),
            sliced=quoted_line_count > max_group_rows(spark),
        )
        records_by_multiline[True] = _bind_records(merged)

    row_counts, errors = _validate(union_all(records_by_multiline.values()), layouts)
    records_by_table = {
        name: records_by_multiline[name in multiline_tables] for name in TABLES
    }
    return ParsedFeed(
        records_by_table, row_counts, errors, time.monotonic() - start_time
    )


def _scan_lines(spark: SparkSession, folder: HadoopDirectory) -> DataFrame:
    """Parse each line into ``fields``, keeping the metadata needed to merge multiline records."""
    if not folder.contains("."):
        raise FileNotFoundError(folder.path)
    paths = []
    for spec in TABLES.values():
        if folder.contains(spec.file_name):
            paths.append(folder.path_of(spec.file_name))
        else:
            logger.warning(
                "%s has no %s; going on without it", folder.path, spec.file_name
            )
    text = col("value")
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        _table_name_from_path(col("_metadata.file_path")).alias("table_name"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("scan_id"),
        csv_text.fields(csv_text.strip_line_ending(text)).alias("fields"),
        text.isin("", "\r").alias("is_blank"),
        text.endswith("\r").alias("has_return"),
        when(text.contains('"'), text).alias("quoted_text"),
        csv_text.ends_quoted(text).alias("opens"),
    )


def _table_name_from_path(path: Column) -> Column:
    """Extract the table name from the file name, falling back to the parent directory name."""
    segments = [
        substring_index(substring_index(path, "/", -depth), "/", 1) for depth in (1, 2)
    ]
    file_names = [spec.file_name for spec in TABLES.values()]
    matched_name = coalesce(
        *(when(segment.isin(file_names), segment) for segment in segments)
    )
    return substring_index(matched_name, ".", 1)


def _original_line_text() -> Column:
    """Reconstruct the original text of a staged line."""
    unquoted = concat_ws("", array_join("fields", ","), when(col("has_return"), "\r"))
    return coalesce("quoted_text", unquoted).alias("text")


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute the line offset and column positions for each input split of a file with headers.

    Scan ids are consecutive within a split, so, as in ``zipWithIndex``, a per-split ``offset`` is
    enough to number a table's lines without sorting them.
    """
    header = when(col("split") == 0, struct("fields", "has_return", "quoted_text"))
    split_stats = lines.groupBy("table_name", "file", "split").agg(
        F.min("scan_id").alias("first_id"),
        F.count("*").alias("lines"),
        count_if("opens").alias("opening_lines"),
        F.count("quoted_text").alias("quoted_lines"),
        min_by(header, "scan_id").alias("header"),
    )
    table_window = Window.partitionBy("table_name").orderBy("file", "split")
    file_window = Window.partitionBy("table_name", "file").orderBy("split")
    start_line_no = F.sum("lines").over(table_window) - col("lines") + 1
    header_line = csv_text.extract_header(concat(_original_line_text(), lit("\n")))
    declared_columns = records.case_by_table(lambda spec: lit(list(spec.columns)))
    positions = transform(
        declared_columns, lambda name: (array_position("headers", name) - 1).cast("int")
    )
    return (
        split_stats.select("*", "header.*", start_line_no.alias("start"))
        .withColumn("headers", first(csv_text.fields(header_line)).over(file_window))
        .withColumn("header_line_no", first("start").over(file_window))
        .dropna(subset="headers")
        .select(
            *("table_name", "file", "split", "headers", "header_line_no"),
            *("opening_lines", "quoted_lines"),
            (col("start") - col("first_id")).alias("offset"),
            positions.alias("places"),
        )
    )


def _merge_multiline_records(lines: DataFrame, *, sliced: bool) -> DataFrame:
    """Merge the lines of each record with a quoted line break, keeping its first ``line_no``.

    Most lines leave the parser's quote state (inside or outside quotes) unchanged. The rest either
    toggle it or reset it to a fixed value, so the state before a line is determined by the last
    reset and the number of toggles since. Only lines that toggle or reset the state are sorted.
    """

    def aggregate_in_file_order(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running_aggregates(
            df,
            ["table_name", "header_line_no"],
            ["line_no"],
            sliced=sliced,
            **aggregates,
        )

    opens_quote = col("opens")
    stays_quoted = col("stays")
    toggle_count = col("swaps")
    quote_states = lines.dropna(subset="quoted_text").select(
        *("table_name", "header_line_no", "line_no", "opens"),
        csv_text.ends_inside_quotes(col("quoted_text")).alias("stays"),
    )
    is_toggle = (opens_quote > stays_quoted).cast("int")
    is_reset = opens_quote == stays_quoted
    quote_states = aggregate_in_file_order(
        quote_states.filter(opens_quote | ~stays_quoted), swaps=sum_before(is_toggle)
    )
    quote_states = aggregate_in_file_order(
        quote_states,
        fixed=last_known(when(is_reset, opens_quote.cast("int") + toggle_count)),
    )
    starts_quoted = (zeroifnull("fixed") + toggle_count) % 2 == 1
    transitions = quote_states.filter(
        when(starts_quoted, ~stays_quoted).otherwise(opens_quote)
    )
    spans = materialize(
        aggregate_in_file_order(transitions, closing=next_row("line_no"))
        .filter(~starts_quoted)
        .select(
            "table_name",
            col("line_no").alias("first_line_no"),
            explode(sequence("line_no", "closing.line_no")).alias("line_no"),
        )
    )
    join_keys = ["table_name", "line_no"]
    sorted_lines = sort_array(collect_list(struct("line_no", _original_line_text())))[
        "text"
    ]
    merged = materialize(
        lines.join(spans, join_keys)
        .groupBy(
            "table_name",
            "header_line_no",
            "places",
            col("first_line_no").alias("line_no"),
        )
        .agg(
            array_join(sorted_lines, "\n").alias("fields"), lit(False).alias("is_blank")
        )
        .withColumn(
            "fields", csv_text.fields(csv_text.strip_line_ending(col("fields")))
        )
    )
    return (
        lines.join(spans, join_keys, "left_anti")
        .select(*merged.columns)
        .unionByName(merged)
    )


def _bind_records(lines: DataFrame) -> DataFrame:
    is_record = (col("line_no") > col("header_line_no")) & ~col("is_blank")
    values = records.bind_fields(col("fields"), col("places")).alias("values")
    return lines.filter(is_record).select("table_name", "line_no", values)


def _validate(
    records_df: DataFrame, layouts: Iterable[Row]
) -> tuple[Counter[str], list[str]]:
    """Return per-table record counts and errors for invalid headers or missing required values."""
    row_counts: Counter[str] = Counter()
    columns_by_error = defaultdict(set)
    counts_df = records_df.groupBy("table_name", records.missing_values()).count()
    for name, missing_columns, count in counts_df.collect():
        row_counts[name] += count
        columns_by_error[f"{name} lacks required values in"].update(missing_columns)
    for layout in layouts:
        spec = TABLES[layout.table_name]
        headers = set(layout.headers)
        columns_by_error[f"{spec.name} lacks the headers"].update(
            set(spec.required_headers) - headers
        )
        if row_counts[spec.name]:
            columns_by_error[f"{spec.name} has the unknown headers"].update(
                headers - set(spec.columns)
            )
    errors = (
        f"{prefix} {', '.join(sorted(names))}"
        for prefix, names in columns_by_error.items()
        if names
    )
    return row_counts, sorted(errors)
