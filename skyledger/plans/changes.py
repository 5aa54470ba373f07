"""Daily summaries kept current by adding only what each landing day changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import shift_days
from skyledger.operators.versions import LANDED, with_landing_time
from skyledger.schema import AIRLINE_KEYS, DATE_COLUMN, FLIGHT_COLUMNS, ROUTE_KEYS, ROW_SHIFT_DAYS
from skyledger.sinks.store import Store

LANDING_DAY = "landing_day"
#: Everything that a summary counts by.
GROUP = list(dict.fromkeys([*AIRLINE_KEYS, *ROUTE_KEYS]))
SUMMARIES = {"airline": AIRLINE_KEYS, "route": ROUTE_KEYS}
_RUN = "run-"


def _finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the runs that wrote all their tables, oldest first."""
    store = Store(spark, root)
    runs = [f"{root}/{name}" for name in store.names(root) if name.startswith(_RUN)]
    return [run for run in runs if store.exists(f"{run}/through/_SUCCESS")]


def _steps(landed: DataFrame, current: DataFrame | None) -> DataFrame:
    """Each id's place per landing day, with the place it had before and whether a later one follows."""
    newest = landed.where("id IS NOT NULL").groupBy("id", LANDING_DAY).agg(F.max(F.struct(LANDED, *FLIGHT_COLUMNS)).alias("row"))
    steps = newest.select("id", LANDING_DAY, F.struct(*[F.col(f"row.{c}") for c in GROUP]).alias("place"), F.lit(False).alias("known"))
    if current is not None:
        steps = steps.unionByName(current)
    days = Window.partitionBy("id").orderBy(F.asc_nulls_first(LANDING_DAY))
    return steps.withColumns({"before": F.lag("place").over(days), "latest": F.lead("known").over(days).isNull()})


def _changes(landed: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows gained and lost per landing day and group; groups that gain as many as they lose are left out."""
    moved = steps.where("NOT known")
    gained = moved.select(LANDING_DAY, "place.*", F.lit(1).alias("change"))
    lost = moved.where("before IS NOT NULL").select(LANDING_DAY, "before.*", F.lit(-1).alias("change"))
    unnamed = landed.where("id IS NULL").select(LANDING_DAY, *GROUP, F.lit(1).alias("change"))
    return _added_up(gained.unionByName(lost).unionByName(unnamed), [LANDING_DAY, *GROUP], "change")


def _added_up(changes: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return changes.groupBy(*keys).agg(F.sum("change").alias(name)).where(F.col(name) != 0)


def apply_landings(
    spark: SparkSession,
    records: DataFrame,
    listing: DataFrame,
    root: str,
    through: date | None = None,
    days: int = ROW_SHIFT_DAYS,
) -> None:
    """Bring both summaries under ``root`` up to the landing day ``through``, by default the last one listed.

    A record that was sent again counts once, where its newest version stands
    (see ``newest_versions``). Only rows that landed after the last run's day are
    compared with the current place of each id, so old days are not counted
    again. Give days on which no more files will land; a file that lands again
    later under the same name brings its rows without an id a second time.

    Each run writes a folder of its own, and its last table makes it count: a run
    that stops leaves the summaries as they were, and one without new landing
    days does nothing. Files that were never listed belong to the first run.
    """
    root = root.rstrip("/")
    finished = _finished_runs(spark, root)
    zone = spark.conf.get("spark.sql.session.timeZone")
    landed = with_landing_time(records, listing).withColumn(LANDING_DAY, F.to_date(F.to_utc_timestamp(LANDED, zone)))
    if through is None:
        through = landed.agg(F.max(LANDING_DAY)).first()[0]
    current = None
    if finished:
        last = spark.read.parquet(f"{finished[-1]}/through").first()[0]
        if through is None or (last is not None and through <= last):
            return
        landed = landed.where(F.col(LANDING_DAY).isNotNull() if last is None else F.col(LANDING_DAY) > F.lit(last))
        current = spark.read.parquet(f"{finished[-1]}/steps").where("latest").select("id", LANDING_DAY, "place", F.lit(True).alias("known"))
    if through is not None:
        landed = landed.where(F.col(LANDING_DAY).isNull() | (F.col(LANDING_DAY) <= F.lit(through)))
    landed = landed.withColumn(DATE_COLUMN, shift_days(DATE_COLUMN, days))

    # Numbered after unfinished runs too, whose folders stay as they are.
    taken = [int(n.removeprefix(_RUN)) for n in Store(spark, root).names(root) if n.startswith(_RUN)]
    run = f"{root}/{_RUN}{max(taken, default=0) + 1:012d}"
    _steps(landed, current).write.parquet(f"{run}/steps")
    _changes(landed, spark.read.parquet(f"{run}/steps")).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    for name, keys in SUMMARIES.items():
        parts = changes.select(*keys, "change")
        if finished:
            parts = parts.unionByName(read_summary(spark, root, name).withColumnRenamed("count", "change"))
        _added_up(parts, keys, "count").write.parquet(f"{run}/{name}")
    spark.createDataFrame([(through,)], "through date").write.parquet(f"{run}/through")


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current 'airline' or 'route' summary that ``apply_landings`` keeps under ``root``."""
    return spark.read.parquet(f"{_finished_runs(spark, root.rstrip('/'))[-1]}/{name}")


def read_changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What each landing day changed in a summary: ``landing_day``, the summary's keys and ``change``, never 0."""
    runs = [f"{run}/changes" for run in _finished_runs(spark, root.rstrip("/"))]
    return _added_up(spark.read.parquet(*runs), [LANDING_DAY, *SUMMARIES[name]], "change")
