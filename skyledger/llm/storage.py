"""Written tables that cut lineage between the steps of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.session import new_run_id, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written as Parquet to the shared work folder and read again.

    Later steps start from files that outlive any executor, and read only the
    columns they use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, column: str, buckets: int, name: str) -> DataFrame:
    """As ``stored``, in buckets by a column, so that joins on it leave this frame where it is."""
    spark, table = df.sparkSession, f"{name}_{new_run_id()}"
    df.write.format("parquet").bucketBy(buckets, column).option("path", work_dir(spark, name)).saveAsTable(table)
    found = spark.table(table)
    # The table is external: its name goes, its files stay.
    spark.sql(f"DROP TABLE {table}")
    return found
