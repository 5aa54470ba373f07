"""Which keys and types of values the lines of landing files hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.validation import is_one_value
from skyledger.schema import FLIGHT_COLUMNS
from skyledger.sources.listing import LANDING_FOLDER


def _tagged(line: Column) -> Column:
    """The line with an 's' at the start of every string, which tells "1" from 1 once values are read as text."""
    plain = F.replace(F.replace(line, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    return F.regexp_replace(plain, '"([^"]*+)"', '"s$1"')


def _type_of(value: Column) -> Column:
    start = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(start == "s", "string")
        .when(start == "{", "object")
        .when(start == "[", "array")
        .when(start.isin("t", "f"), "boolean")
        .when(value.rlike("[.eE]"), "decimal")
        .otherwise("integer")
    )


def landing_key_types(lines: DataFrame, listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """One row per top-level key and JSON type of its values in ``lines`` (``file_name``, ``line``).

    Returns ``key``, ``json_type``, ``is_declared`` (whether the flight schema has
    the key), ``n_records``, ``n_files`` and ``first_landed_at``, the earliest
    time at which ``listing`` has one of the files. Only lines with one valid
    object, or one array of objects, in files that end in '.json' count. A key
    that an object repeats counts once per type.
    """
    line = F.col("line")
    text = F.when(line.rlike(r"^\s*\["), _tagged(line)).otherwise(F.concat(F.lit("["), _tagged(line), F.lit("]")))
    records = (
        lines.where(F.col("file_name").endswith(".json") & line.rlike(r"^\s*[\[{]") & is_one_value(line))
        .select("file_name", F.from_json(text, "array<map<string,string>>").alias("records"))
        .where(~F.exists("records", lambda r: r.isNull()))
        .select("file_name", F.explode("records").alias("record"))
    )
    pairs = F.transform(
        F.map_entries("record"),
        lambda e: F.struct(F.substring(e["key"], 2, 1 << 30).alias("key"), _type_of(e["value"]).alias("json_type")),
    )
    per_file = (
        records.select("file_name", F.explode(F.array_distinct(pairs)).alias("pair"))
        .groupBy("file_name", "pair.key", "pair.json_type")
        .agg(F.count("*").alias("n"))
    )
    landed = listing.where(F.col("folder") == folder).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return (
        per_file.join(landed, "file_name", "left")
        .groupBy("key", "json_type")
        .agg(F.sum("n").alias("n_records"), F.count("*").alias("n_files"), F.min("landed_at").alias("first_landed_at"))
        .select("key", "json_type", F.col("key").isin(FLIGHT_COLUMNS).alias("is_declared"), "n_records", "n_files", "first_landed_at")
    )
