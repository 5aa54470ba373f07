"""Quarantine of bad landing lines.

Good lines are parsed with the declared schema and written as Parquet rows;
bad lines are written, as given, with their file name and 1-based line
number, to a quarantine folder. One pass writes each line's position, and its
text only if it is bad; line numbers come from that table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.validation import classify_lines, good_records
from skyledger.schema import LANDING_PATTERN
from skyledger.session import refuse_overlap
from skyledger.sources.lines import number_lines, raw_lines_with_position, written

QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


class BadLineError(ValueError):
    """Raised when a run set to fail on bad input meets a bad line."""


def quarantine_bad_lines(
    spark: SparkSession,
    source_dir: str,
    good_path: str,
    bad_path: str,
    pattern: str | None = LANDING_PATTERN,
    fail_on_bad: bool = False,
) -> DataFrame:
    """Split the landing files under ``source_dir`` into good rows and bad lines.

    Writes good rows (declared schema) as Parquet to ``good_path`` and bad
    lines (file_name, line_no, line) as Parquet to ``bad_path``; both are
    replaced. With ``fail_on_bad`` the run stops with ``BadLineError`` at the
    first bad line, before writing anything. Returns the quarantined lines
    read back.
    """
    refuse_overlap(source_dir, [good_path, bad_path])
    classified = classify_lines(raw_lines_with_position(spark, source_dir, pattern))
    positions = written(
        classified.select(
            "file_path", "block_start", "row_id", F.when(F.col("bad"), F.col("line")).alias("line")
        )
    )
    numbered_bad = number_lines(positions, source_dir, only=F.col("line").isNotNull()).select(
        *QUARANTINE_COLUMNS
    )
    if fail_on_bad:
        first = numbered_bad.orderBy("file_name", "line_no").limit(1).collect()
        if first:
            row = first[0]
            raise BadLineError(f"bad line {row.file_name}:{row.line_no}: {row.line[:200]!r}")
    numbered_bad.write.mode("overwrite").parquet(bad_path)
    good_records(classified).write.mode("overwrite").parquet(good_path)
    return spark.read.parquet(bad_path).select(
        F.col("file_name"), F.col("line_no").cast("int"), F.col("line")
    )
