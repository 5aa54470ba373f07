"""The current version of flight records that were sent again or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema import FLIGHT_COLUMNS
from skyledger.sources.listing import INPUT_FOLDER

LANDED = "landed_at"


def with_landing_time(records: DataFrame, listing: DataFrame, folder: str = INPUT_FOLDER) -> DataFrame:
    """The records with ``landed_at``, the latest time at which their ``source_file`` landed in ``folder``; null if never listed."""
    landed = (
        listing.where(F.col("folder") == folder)
        .groupBy(F.col("file_name").alias("source_file"))
        .agg(F.max("landed_at").alias(LANDED))
    )
    return records.join(landed, "source_file", "left")


def newest_versions(landed: DataFrame) -> DataFrame:
    """One row per id of records with a ``landed_at``; rows without an id all stay.

    The row that landed last is kept. Of several that landed at the same time it
    is the one that sorts last by the declared columns, nulls first, so the
    result depends neither on the order of the rows nor on how they are
    partitioned. Each task first reduces its rows to one per id, so an id that
    was sent very often is no burden to the task that gathers it.
    """
    columns = [LANDED, *FLIGHT_COLUMNS]
    newest = landed.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct(*columns)).alias("newest"))
    return newest.select("newest.*").unionByName(landed.where("id IS NULL").select(*columns))
