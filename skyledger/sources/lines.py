"""Raw lines of landing files, with their file name and 1-based line number.

Spark's text reader splits large files into blocks that different tasks read,
and carries no line numbers. Numbers are rebuilt exactly and in parallel:

* each row gets ``monotonically_increasing_id()`` straight off the scan, which
  is increasing and gap-free within a block because a block's lines are read
  in order by one task;
* a small aggregate gives, per (file, block), its line count and first id, and
  a window over the blocks of each file (one row per block, not per line) adds
  up the lines of the earlier blocks;
* line number = lines in earlier blocks + position within the block + 1.

No task ever holds a whole file, and the per-line work is a join with a table
that has one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.schema import LANDING_PATTERN
from skyledger.session import work_dir


def relative_name(file_path: str, root: str) -> F.Column:
    """The part of ``file_path`` after ``root``'s folder, e.g. 'sub/a.json'.

    Falls back to the base name if the root does not appear in the path.
    """
    tail = root.split("://", 1)[-1]
    if tail.startswith("file:"):
        tail = tail[len("file:") :]
    tail = tail.rstrip("/") + "/"
    col = F.col(file_path)
    pos = F.locate(tail, col)
    rest = col.substr(pos + F.lit(len(tail)), F.length(col))
    return F.when(pos > 0, rest).otherwise(F.substring_index(col, "/", -1))


def _line_reader(spark: SparkSession, pattern: str | None, recursive: bool) -> DataFrameReader:
    """A text reader splitting on line feeds only, limited to files matching ``pattern``."""
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def read_lines(
    spark: SparkSession,
    paths: str | list[str],
    pattern: str | None = LANDING_PATTERN,
    recursive: bool = True,
) -> DataFrame:
    """Every line of the matching files as column ``line``, exactly as stored.

    Lines split on '\\n' only, so a trailing carriage return stays in the
    line. Adds ``file_path`` (the file's URI) and ``file_name`` (its base name).
    """
    return _line_reader(spark, pattern, recursive).text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
    )


def read_numbered_lines(
    spark: SparkSession,
    root: str,
    pattern: str | None = LANDING_PATTERN,
    recursive: bool = True,
) -> DataFrame:
    """Lines of the files under folder ``root`` with exact line numbers.

    Columns: file_name (path relative to ``root``), line_no (1-based INT),
    line (as stored, trailing carriage return included).
    """
    return number_lines(written(raw_lines_with_position(spark, root, pattern, recursive)), root)


def written(positioned: DataFrame) -> DataFrame:
    """Rows of ``raw_lines_with_position`` written to the shared work folder and read again.

    Where a scan cuts files into blocks depends on the cores at hand. A written
    table keeps the blocks of one scan for all that is derived from them.
    """
    path = work_dir(positioned.sparkSession, "lines")
    positioned.write.parquet(path)
    return positioned.sparkSession.read.schema(positioned.schema).parquet(path)


def number_lines(positioned: DataFrame, root: str, only: Column | None = None) -> DataFrame:
    """Attach ``file_name`` and ``line_no`` to ``written`` lines, or to those for which ``only`` holds."""
    chosen = positioned if only is None else positioned.where(only)
    return chosen.join(block_offsets(positioned), ["file_path", "block_start"]).select(
        relative_name("file_path", root).alias("file_name"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1)
        .cast("int")
        .alias("line_no"),
        *[c for c in positioned.columns if c not in ("file_path", "block_start", "row_id")],
    )


def raw_lines_with_position(
    spark: SparkSession,
    root: str,
    pattern: str | None = LANDING_PATTERN,
    recursive: bool = True,
) -> DataFrame:
    """Lines as stored with their file URI, block offset and scan position.

    ``row_id`` must be taken directly off the scan, before any filter, so that
    it numbers each block's lines consecutively.
    """
    return _line_reader(spark, pattern, recursive).text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def block_offsets(raw: DataFrame) -> DataFrame:
    """Per (file, block): first row id and the number of lines in earlier blocks.

    One row per input block (about one per ``maxPartitionBytes`` of input), so
    it stays small next to the lines it numbers.
    """
    per_block = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("row_id").alias("first_row")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start")
    return per_block.select(
        "file_path",
        "block_start",
        "first_row",
        (F.sum("n_lines").over(earlier) - F.col("n_lines")).alias("lines_before"),
    )
