"""The declared flight schema and the job's fixed names and offsets."""

from pyspark.sql import types as T

# The twelve declared flight columns, in declared order, with their types.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("flight_num", T.IntegerType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("source_airport", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("distance", T.LongType()),
        T.StructField("departure_time", T.LongType()),
        T.StructField("arrival_time", T.LongType()),
        T.StructField("departure_delay", T.LongType()),
        T.StructField("arrival_delay", T.LongType()),
        T.StructField("airtime", T.LongType()),
    ]
)

FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]

# The day column: shifted, grouped on, sorted on and used as the partition key.
DATE_COLUMN = "flight_date"

# Layout of day-partitioned outputs as read back: the partition column moves last.
PARTITIONED_COLUMNS = [c for c in FLIGHT_COLUMNS if c != DATE_COLUMN] + [DATE_COLUMN]
PARTITIONED_SCHEMA = T.StructType(
    [FLIGHT_SCHEMA[c] for c in PARTITIONED_COLUMNS]
)

# Days added to every record's flight_date.
ROW_SHIFT_DAYS = 753
# Days added to the date in a landing file's name when it is restaged.
FILE_SHIFT_DAYS = 723

# Catalog names of the three published tables.
DATABASE = "flight_data"
FLIGHTS_TABLE = "flights"
AIRLINE_TABLE = "count_total_flight_airlines_per_day"
ROUTE_TABLE = "count_flight_travels_per_day"
# The table that holds every version of every record.
HISTORY_TABLE = "flight_history"

# Group keys of the two daily summaries.
AIRLINE_KEYS = ["flight_date", "airline_code"]
ROUTE_KEYS = ["flight_date", "source_airport", "destination_airport"]

# Folder names of the three file exports under an output folder.
EXPORT_FOLDERS = {
    "csv": "flights.csv",
    "parquet": "flights.parquet",
    "json": "flights.json",
}

# Landing files the jobs read: names ending in ".json", case-sensitive.
LANDING_PATTERN = "*.json"
