"""Small helpers for operators that process Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lower-cases A-Z and turns every byte that is neither a letter, a digit nor part of a non-ASCII character to a space.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def blank_separated_words(text: str | None) -> list[bytes]:
    """A-Z lower-cased words between ASCII white space; none for null."""
    return text.encode().translate(_LOWER).split() if text else []


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """The frame without columns of these names, in any case, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, t) for n, t in fields)])


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str | None]:
    """One value at a time, so that a batch of long texts is never held twice."""
    for value in batch.column(column):
        yield value.as_py()


def extend(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with further columns at its end, or with new values for those it has."""
    arrays = {**dict(zip(batch.schema.names, batch.columns)), **columns}
    return pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))
