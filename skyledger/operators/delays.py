"""Delay reports over flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference statement of the report over shifted records, in DuckDB's dialect.
MONTHLY_AIRLINE_DELAYS_SQL = """
SELECT CAST(date_trunc('month', flight_date + 753) AS DATE) AS month, airline_code,
       count(*) AS n_flights,
       avg(departure_delay) AS mean_departure_delay,
       avg(arrival_delay) AS mean_arrival_delay,
       quantile_disc(arrival_delay, 0.9) AS p90_arrival_delay
FROM flight_records
GROUP BY ALL
"""


def monthly_airline_delays(shifted: DataFrame) -> DataFrame:
    """Per month and airline: flights, mean delays, and the arrival delay that nine tenths stay within.

    Means and the percentile leave out null delays; the percentile is a delay
    that occurs, not interpolated. Its aggregate keeps one count per distinct
    delay, so a large airline stays small.
    """
    return shifted.groupBy(F.trunc("flight_date", "month").alias("month"), "airline_code").agg(
        F.count("*").alias("n_flights"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY arrival_delay)").cast("long").alias("p90_arrival_delay"),
    )
