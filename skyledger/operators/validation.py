"""Validation of raw JSON lines against the declared flight schema.

The rules are those of Spark's JSON reader in its default permissive mode,
applied per line with ``from_json`` so the text is parsed once, inside the
JVM, with the line's file and number still attached:

* a line of only white space gives no row and is not bad;
* a JSON object gives one row; it is bad when a declared key (matched
  exactly, case included) holds a non-null value its column cannot hold,
  which the parser reports in the corrupt-record field;
* a one-line array gives one row per element; it is bad unless it parses and
  every element is an object without such a value (elements are split out as
  JSON text first, because a struct-array parse hides element errors);
* anything else is bad, also text after the first value, and values in a
  notation that JSON does not have, such as single quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schema import FLIGHT_SCHEMA

CORRUPT_FIELD = "_corrupt_record"
_BLANK = r"^[ \t\r\n]*$"
_ARRAY = r"^[ \t\r\n]*\["


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _parse_object(text: Column, schema: T.StructType) -> Column:
    return F.from_json(
        text, _with_corrupt(schema), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}
    )


def is_one_value(line: Column) -> Column:
    """Whether a line is one JSON value and nothing else.

    The parser stops after the first value, so the line is put into an object
    with a mark behind it, which is reached only if the line is whole. The mark
    is the line's own digest, which no line can hold.
    """
    mark = F.md5(line)
    wrapped = F.concat(F.lit('{"values":['), line, F.lit('],"mark":"'), mark, F.lit('"}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(wrapped, "values array<string>, mark string", strict)
    return F.coalesce((read["mark"] == mark) & (F.size(read["values"]) == 1), F.lit(False))


def classify_lines(lines: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Add ``blank``, ``bad`` and ``records`` (the parsed rows of the line) to ``lines``.

    ``lines`` needs a string column ``line``; other columns are kept.
    """
    line = F.col("line")
    is_array = line.rlike(_ARRAY)
    elements = F.when(is_array, F.from_json(line, T.ArrayType(T.StringType())))
    parsed_elements = F.transform(elements, lambda e: _parse_object(e, schema))
    parsed_object = F.when(~is_array, _parse_object(line, schema))
    array_bad = (
        elements.isNull()
        | F.exists(elements, lambda e: e.isNull())
        | F.exists(parsed_elements, lambda p: p[CORRUPT_FIELD].isNotNull())
    )
    object_bad = parsed_object[CORRUPT_FIELD].isNotNull()
    blank = line.rlike(_BLANK)
    return lines.withColumns(
        {
            "blank": blank,
            "bad": ~blank & (F.when(is_array, array_bad).otherwise(object_bad) | ~is_one_value(line)),
            "records": F.when(is_array, parsed_elements).otherwise(F.array(parsed_object)),
        }
    )


def good_records(classified: DataFrame, schema: T.StructType = FLIGHT_SCHEMA) -> DataFrame:
    """The declared columns of every row of the good, non-blank lines."""
    rows = classified.filter(~F.col("blank") & ~F.col("bad")).select(
        F.explode("records").alias("r")
    )
    return rows.select(*[F.col("r")[c].alias(c) for c in schema.fieldNames()])


def bad_lines(classified: DataFrame) -> DataFrame:
    """The bad lines, with every other column of ``classified`` except the parse results."""
    return classified.filter(F.col("bad")).drop("blank", "bad", "records")


