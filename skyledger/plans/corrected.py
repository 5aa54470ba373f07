"""The warehouse tables from the current version of every flight record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.shift import shift_flight_dates
from skyledger.operators.versions import newest_versions, with_landing_time
from skyledger.plans.refresh import publish_tables
from skyledger.schema import DATABASE, PARTITIONED_COLUMNS, ROW_SHIFT_DAYS


def corrected_warehouse_refresh(
    spark: SparkSession,
    records: DataFrame,
    listing: DataFrame,
    table_dir: str,
    database: str = DATABASE,
    days: int = ROW_SHIFT_DAYS,
) -> DataFrame:
    """Replace the detail table and both summaries, counting re-sent and corrected records once.

    ``records`` are flight rows with their ``source_file``; ``listing`` says when
    each file landed. See ``newest_versions`` for the row that is kept. A record
    whose date was corrected stands on its new day only. Returns the rows of the
    detail table.
    """
    current = newest_versions(with_landing_time(records, listing))
    tables = publish_tables(spark, shift_flight_dates(current, days), table_dir, database)
    return tables["flights_table"].select(*PARTITIONED_COLUMNS)
