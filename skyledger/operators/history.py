"""Every version of flight records that were sent again or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.versions import LANDED
from skyledger.schema import FLIGHT_COLUMNS


def version_history(landed: DataFrame) -> DataFrame:
    """Records with a ``landed_at`` as versions, each with the time span in which it was current.

    Of an id's rows that landed at one time only the one that sorts last counts,
    nulls first. A row equal to the version before it adds none. ``valid_from``
    is when the version landed, null if it is not known, which comes first.
    ``valid_to`` is when the next one did, null for the current version. Rows
    without an id stay as they are and never end.

    Each task first reduces its rows to one per id and landing time, so the
    window over an id holds at most one row per time at which files landed.
    """
    version = F.struct(*FLIGHT_COLUMNS)
    by_time = landed.where("id IS NOT NULL").groupBy("id", LANDED).agg(F.max(version).alias("version"))
    times = Window.partitionBy("id").orderBy(F.asc_nulls_first(LANDED))
    before = by_time.withColumns({"before": F.lag("version").over(times), "first": F.row_number().over(times) == 1})
    changed = before.where(F.col("first") | ~F.col("version").eqNullSafe(F.col("before")))
    spans = changed.select("version.*", F.col(LANDED).alias("valid_from"), F.lead(LANDED).over(times).alias("valid_to"))
    unnamed = landed.where("id IS NULL").select(*FLIGHT_COLUMNS, F.col(LANDED).alias("valid_from"))
    return spans.unionByName(unnamed, allowMissingColumns=True)
