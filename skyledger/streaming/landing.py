"""Structured Streaming over a landing folder of JSON Lines flight files.

Every stream reads the folder with Spark's file source. Its checkpoint keeps
the log of files already taken, so each file is processed exactly once
however often the query stops and restarts, and files that land late, for
old days, are taken like any other (no watermark drops anything).

A trigger is a ``DataStreamWriter.trigger`` keyword mapping; the default,
``{"availableNow": True}``, processes everything that has landed and stops,
which suits a scheduled incremental run. Pass ``{"processingTime": "1 minute"}``
for a continuously running query, and ``max_files_per_trigger`` to bound the
size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from skyledger.functions.dates import file_date_of_name
from skyledger.operators.counts import count_by
from skyledger.operators.shift import shift_flight_dates
from skyledger.schema import (
    DATE_COLUMN,
    EXPORT_FOLDERS,
    FILE_SHIFT_DAYS,
    FLIGHT_SCHEMA,
    LANDING_PATTERN,
    PARTITIONED_COLUMNS,
    PARTITIONED_SCHEMA,
    ROW_SHIFT_DAYS,
)
from skyledger.sinks.tables import create_swapped_table, quote_name, replace_by_swap

DEFAULT_TRIGGER = {"availableNow": True}


def _source_reader(
    spark: SparkSession,
    pattern: str | None,
    max_files_per_trigger: int | None,
    source_options: dict[str, str] | None = None,
) -> DataStreamReader:
    """A file-source reader over a landing folder.

    ``source_options`` pass through to Spark's file source, for example
    ``cleanSource`` with ``sourceArchiveDir`` to move processed files out of
    a large landing folder. No file is too old to be read: the source would
    otherwise pass over files a week older than the newest one.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**(source_options or {}))


def landing_flights(
    spark: SparkSession,
    landing_dir: str,
    days: int = ROW_SHIFT_DAYS,
    pattern: str | None = LANDING_PATTERN,
    max_files_per_trigger: int | None = None,
    source_options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of flight rows from newly landed files, dates shifted ``days`` days.

    Lines are read exactly as the batch scan reads them (declared schema,
    permissive defaults).
    """
    reader = _source_reader(spark, pattern, max_files_per_trigger, source_options)
    return shift_flight_dates(reader.schema(FLIGHT_SCHEMA).json(landing_dir), days)


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def start_flight_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    table_path: str,
    checkpoint: str,
    days: int = ROW_SHIFT_DAYS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the rows of each newly landed file to the day-partitioned detail table.

    The table is created at ``table_path`` if missing. Spark's file sink
    commits each micro-batch to its metadata log, and readers of the table
    see only committed files, so a restart neither loses nor repeats a file.
    The location must hold only this stream's output: files that a batch job
    writes there are not in the log and stay invisible to readers.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({PARTITIONED_SCHEMA.toDDL()}) "
        f"USING parquet PARTITIONED BY ({DATE_COLUMN}) LOCATION '{table_path}'"
    )
    rows = landing_flights(
        spark,
        landing_dir,
        days,
        max_files_per_trigger=max_files_per_trigger,
        source_options=source_options,
    )
    writer = (
        rows.select(*PARTITIONED_COLUMNS)
        .writeStream.partitionBy(DATE_COLUMN)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).toTable(table)


def start_daily_counts(
    spark: SparkSession,
    landing_dir: str,
    keys: list[str],
    table: str,
    table_path: str,
    checkpoint: str,
    days: int = ROW_SHIFT_DAYS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Keep the flight counts per ``keys`` current in ``table`` as files land.

    The running counts live in the query's state store (checkpointed with
    each micro-batch), one entry per group; the group space is days times
    codes, so it stays small, and without a watermark a late file still
    raises the count of its old day. Each micro-batch partially aggregates
    its new rows before the shuffle, then swaps the full, updated counts into
    the table (see ``replace_by_swap``), so readers never see a half-written
    table and replaying a batch after a failure rewrites the same rows.
    """
    columns = ", ".join(f"`{k}` {FLIGHT_SCHEMA[k].dataType.simpleString()}" for k in keys)
    create_swapped_table(spark, table, f"{columns}, `count` BIGINT", table_path)

    def publish(counts: DataFrame, batch_id: int) -> None:
        replace_by_swap(spark, table, counts)

    rows = landing_flights(
        spark,
        landing_dir,
        days,
        max_files_per_trigger=max_files_per_trigger,
        source_options=source_options,
    )
    writer = (
        count_by(rows, keys)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_restage(
    spark: SparkSession,
    landing_dir: str,
    dest: str,
    checkpoint: str,
    days: int = FILE_SHIFT_DAYS,
    trigger: dict | None = None,
    pattern: str | None = LANDING_PATTERN,
    max_files_per_trigger: int | None = None,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Copy each newly landed file's lines, unchanged, under ``dest/file_date=...``.

    file_date is the first yyyy-mm-dd date in the file's base name plus
    ``days``, or null. The text sink's metadata log makes each file's copy
    appear exactly once.
    """
    reader = _source_reader(spark, pattern, max_files_per_trigger, source_options).option(
        "lineSep", "\n"
    )
    lines = reader.text(landing_dir).select(
        F.col("value").alias("line"),
        file_date_of_name(F.col("_metadata.file_name"), days).alias("file_date"),
    )
    writer = (
        lines.writeStream.format("text")
        .partitionBy("file_date")
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start(dest)


def start_file_exports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_root: str,
    days: int = ROW_SHIFT_DAYS,
    trigger: dict | None = None,
    formats: tuple[str, ...] = ("csv", "parquet", "json"),
    max_files_per_trigger: int | None = None,
    source_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Append newly landed rows to day-partitioned CSV, Parquet and JSON folders.

    One query per folder, each with its own checkpoint and file-sink log:
    every folder is exactly-once on its own, which a single query writing
    three folders from ``foreachBatch`` could not promise.
    """
    queries = []
    for fmt in formats:
        rows = landing_flights(
            spark,
            landing_dir,
            days,
            max_files_per_trigger=max_files_per_trigger,
            source_options=source_options,
        )
        writer = (
            rows.select(*PARTITIONED_COLUMNS)
            .writeStream.format(fmt)
            .partitionBy(DATE_COLUMN)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{fmt}")
        )
        queries.append(
            _with_trigger(writer, trigger).start(f"{out_dir.rstrip('/')}/{EXPORT_FOLDERS[fmt]}")
        )
    return queries
