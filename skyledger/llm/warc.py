"""WARC archives whose payloads are written and read in chunks.

A payload longer than a chunk becomes a record and its continuation records,
so that no task builds the text of a whole large record. The reader turns an
archive into a table of chunks, each with its record's identifier, its number
and the size and digest of the payload up to its end.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a payload in one record of the archive, and bytes in one row when read.
CHUNK = 64 * 1024
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = "\r\n"

CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk_no long, "
    "chunk binary, bytes_so_far long, digest_so_far string, last boolean"
)


def _uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null. White space and control characters in a value become %20."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20"), F.lit(LINE)), F.lit(""))


def plan_records(pages: DataFrame, record_id: str = "page_id", uri: str = "url", payload: str = "html", revisit_from: int = 1000) -> DataFrame:
    """One row per page: ``id``, ``uri``, ``payload``, ``bytes``, ``digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest id keeps the payload; ``refers_to`` is its id in the rows
    of the others, whose ``payload`` is null. A null payload is empty.
    """
    text = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    rows = pages.select(F.col(f"`{record_id}`").alias("id"), F.col(f"`{uri}`").alias("uri"), text.alias("payload")).withColumns(
        {"bytes": F.octet_length("payload"), "digest": F.sha1(F.encode("payload", "UTF-8"))}
    )
    holders = rows.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    return rows.join(holders, "digest", "left").select(
        "id", "uri", F.when(~repeats, F.col("payload")).alias("payload"), "bytes", "digest", F.when(repeats, F.col("holder")).alias("refers_to")
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the rows of ``plan_records`` as gzip-compressed WARC files, one per partition."""
    revisit = F.col("refers_to").isNotNull()
    pieces = F.greatest(F.lit(1), F.ceil(F.char_length("payload") / CHUNK).cast("int"))
    chunks = F.transform(F.sequence(F.lit(1), F.coalesce(pieces, F.lit(1))), lambda k: F.coalesce(F.substring(F.col("payload"), (k - 1) * CHUNK + 1, F.lit(CHUNK)), F.lit("")))
    rows = records.withColumns({"pieces": F.coalesce(pieces, F.lit(1)), "date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")}).select("*", F.posexplode(chunks).alias("at", "text"))
    first, split = F.col("at") == 0, F.col("pieces") > 1
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("bytes"), F.lit(LINE * 2))
    block = F.when(first, F.concat(http, F.col("text"))).otherwise(F.col("text"))
    own = _uri(F.col("id"))
    number = (F.col("at") + 1).cast("string")
    headers = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", F.when(~first, F.lit("continuation")).when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.when(first, own).otherwise(F.regexp_replace(own, ">$", F.concat(F.lit(":"), number, F.lit(">"))))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        _header("WARC-Refers-To", F.when(revisit, _uri(F.col("refers_to")))),
        _header("WARC-Segment-Number", F.when(split, number)),
        _header("WARC-Segment-Origin-ID", F.when(~first, own)),
        _header("WARC-Segment-Total-Length", F.when(split & (F.col("at") == F.col("pieces") - 1), (F.col("bytes") + F.octet_length(http)).cast("string"))),
        _header("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(LINE),
    )
    # Two line breaks end a record, so they are the separator of rows.
    rows.withColumn("block", block).select(F.concat(headers, F.col("block")).alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


class _Record:
    """The payload of one record as it streams by."""

    def __init__(self, headers: dict[str, str]):
        self.headers, self.kind = headers, headers.get("warc-type", "")
        self.digest, self.size, self.number = hashlib.sha1(), 0, 0
        self.http: dict[str, str] = {}

    def row(self, chunk: bytes, last: bool) -> tuple:
        ref = self.headers.get("warc-refers-to")
        size, digest = self.size, self.digest.hexdigest()
        if self.kind == "revisit":
            size = int(self.http.get("content-length", 0))
            digest = self.headers.get("warc-payload-digest", "").removeprefix("sha1:")
        self.number += 1
        return _id(self.headers.get("warc-record-id")), self.kind, _id(ref), self.number - 1, chunk, size, digest, last


def _id(uri: str | None) -> str | None:
    return uri.removeprefix("<urn:record:").removesuffix(">") or None if uri else None


def _field(line: bytes) -> tuple[str, str]:
    name, _, value = line.decode().partition(":")
    return name.strip().lower(), value.strip()


class _Parser:
    """Reads an archive line by line; lines are what stands between CRLF pairs."""

    def __init__(self, keep: bool):
        self.keep = keep
        self.record: _Record | None = None
        self.headers: dict[str, str] | None = None
        self.left = 0
        self.in_http = False
        self.held: list[bytes] = []
        self.held_bytes = 0

    def _chunk(self, last: bool) -> tuple:
        chunk, self.held, self.held_bytes = b"".join(self.held), [], 0
        return self.record.row(chunk if self.keep else None, last)

    def end(self):
        """The last row of the record that a new record or the end of the file closes."""
        if self.record:
            yield self._chunk(True)
        self.record = None

    def feed(self, line: bytes):
        if self.left:
            data = line + b"\r\n" if self.left >= len(line) + 2 else line
            self.left -= len(data)
            if self.in_http:
                if line and b":" in line:
                    name, value = _field(line)
                    self.record.http[name] = value
                self.in_http = bool(line)
                return
            if self.held_bytes >= CHUNK:
                yield self._chunk(False)
            self.record.digest.update(data)
            self.record.size += len(data)
            self.held_bytes += len(data)
            if self.keep:
                self.held.append(data)
        elif self.headers is None:
            if line.startswith(b"WARC/"):
                self.headers = {}
        elif line:
            name, value = _field(line)
            self.headers[name] = value
        else:
            headers, self.headers = self.headers, None
            self.left = int(headers.get("content-length", 0))
            if headers.get("warc-type") != "continuation":
                yield from self.end()
                self.record = _Record(headers)
                self.in_http = headers.get("content-type", "").startswith("application/http")


def _reader(keep: bool):
    def run(batches):
        parser, file, rows = _Parser(keep), None, []
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        names = [c.split()[0] for c in CHUNKS.split(", ")]

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
            rows.clear()
            return out

        for batch in batches:
            for line, name in zip(batch.column(0), batch.column(1)):
                if (name := name.as_py()) != file:
                    rows.extend(parser.end())
                    parser, file = _Parser(keep), name
                rows.extend(parser.feed(line.as_py()))
                if len(rows) >= 256:
                    yield flush()
        rows.extend(parser.end())
        yield flush()

    return run


def read_warc(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The archives under ``path`` as a table of payload chunks.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``chunk_no`` from 0,
    ``chunk`` (null without ``keep_payload``), ``bytes_so_far``,
    ``digest_so_far`` (lower-case hex SHA-1) and ``last``. Each record has
    exactly one last chunk, with the size and digest of its full payload; a
    revisit has one empty chunk with those its headers state. Compressed files
    are read by one task each, in order, a line at a time.
    """
    lines = spark.read.option("lineSep", LINE).text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    return lines.mapInArrow(_reader(keep_payload), CHUNKS)
