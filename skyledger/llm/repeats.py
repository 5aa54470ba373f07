"""Removal of long byte strings that an earlier document holds already.

Each text is cut into overlapping segments such that equal strings of
``LENGTH`` bytes always lie in segments with the same key: the smallest hash of
the string's short substrings. A key belongs to a shard. Shards first get the
keys alone, and answer which of them several documents have. Only segments with
such a key are sent after them.

A shard keeps a family of suffix arrays whose sizes grow geometrically. A new
batch gets an array of its own, which is scanned against every level. Of two
documents with a common string, the one with the larger id loses it, whichever
came first. Only the other one's suffix stays, so what a shard keeps is bounded
by its distinct strings however often they occur. Then levels of similar size
are merged. Suffixes are ordered by a 64-bit fingerprint of their first
``LENGTH`` bytes, which is as far as matches are looked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shingles import scramble
from skyledger.llm.storage import stored, stored_in_buckets

LENGTH = 50
#: Bytes of the substrings that choose a key.
GRAM = 16
#: Text per shard, and text in a batch, in bytes. A task searches several shards, one after another.
SHARD_BYTES = 8 << 20
BATCH_BYTES = 8 << 20
SHARDS_PER_TASK = 4
#: Spark's default limit for the buckets of a table. Beyond it a bucket holds more batches.
MOST_BUCKETS = 100_000
#: Suffixes that a shard gathers, from however many batches, before it adds them to its arrays.
SUFFIXES_AT_ONCE = 1 << 20
#: Packed segments sent on together, in bytes.
SENT_AT_ONCE = 1 << 20
#: Bits for a document's place in its batch, and for a batch's place in the task that made it.
PLACE_BITS = 20
#: Strings whose fingerprints are computed at once, few enough for the cache.
AT_ONCE = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CODEC = "zstd"

TEXTS = "batch long, ids array<long>, sizes array<int>, data binary"
OFFERED = "shard int, batch long, keys binary, several binary"
ANSWERED = "batch long, shard int, shared binary"
SENT = "shard int, batch long, n int, ids binary, docs binary, places binary, data binary"
FOUND = "batch long, spans binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four and the eight bytes from each place on, as numbers."""
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four, four[:-4] | four[4:] << np.uint64(32)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes and keys of segments that hold every string of ``LENGTH`` bytes once."""
    _, eight = _words(data)
    grams = scramble(eight[: len(data) - GRAM + 1] * _MIX + eight[GRAM - 8 :])
    width, least = 1, grams
    while 2 * width <= LENGTH - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return first, np.diff(first, append=len(least)) + LENGTH - 1, least[first]


def _flat(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several runs, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _table(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[t]) for k, t in enumerate(types)], names=list(names))


def _batched(batches):
    """Texts in compressed batches, each with a number of its own."""
    number = TaskContext.get().partitionId() << PLACE_BITS
    ids, held, size = [], [], 0

    def flush():
        return _table(TEXTS, [(number, ids, [len(t) for t in held], pa.compress(b"".join(held), _CODEC, asbytes=True))])

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            held.append((text.as_py() or "").encode())
            # Short texts count for more than their bytes, which bounds their number.
            size += len(held[-1]) + 64
            if size >= BATCH_BYTES:
                yield flush()
                ids, held, size, number = [], [], 0, number + 1
    if held:
        yield flush()


def _rows(batches):
    """Single rows of packed frames, since each may be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _texts(row: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, text sizes and joined texts of a batch."""
    sizes = row["sizes"].values.to_numpy().astype(np.int64)
    return row["ids"].values, sizes, np.frombuffer(pa.decompress(row["data"].as_py(), int(sizes.sum()), _CODEC, asbytes=True), np.uint8)


def _by_shard(sizes: np.ndarray, data: np.ndarray, shards: int):
    """Per shard of a batch, its segments: documents, starts, sizes and keys."""
    ends = np.cumsum(sizes)
    long = np.flatnonzero(sizes >= LENGTH)
    if not len(long):
        return
    parts = [segments(data[ends[d] - sizes[d] : ends[d]]) for d in long]
    starts, lengths, keys = (np.concatenate(x) for x in zip(*parts))
    doc = np.repeat(long, [len(p[0]) for p in parts])
    shard = (keys % np.uint64(shards)).astype(np.int32)
    keys = (keys // np.uint64(shards)).astype(np.uint32)
    order = np.argsort(shard, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        yield int(shard[at[0]]), doc[at], starts[at], lengths[at], keys[at]


def _offered(shards: int):
    """Per batch and shard, the distinct keys in order, and which of them several documents of the batch have."""

    def run(batches):
        for row in _rows(batches):
            _, sizes, data = _texts(row)
            out = []
            for shard, doc, _, _, keys in _by_shard(sizes, data, shards):
                once = np.unique(keys.astype(np.uint64) << np.uint64(32) | doc.astype(np.uint64)) >> np.uint64(32)
                distinct, counts = np.unique(once.astype(np.uint32), return_counts=True)
                out.append((shard, row["batch"].as_py(), distinct.tobytes(), np.packbits(counts > 1).tobytes()))
            yield _table(OFFERED, out)

    return run


def _answered(batches):
    """For each batch, one bit per key that it offered: whether another document has it too. Rows come by shard."""

    def answers(held):
        several = [k[np.unpackbits(more, count=len(k)).astype(bool)] for _, k, more in held]
        distinct, counts = np.unique(np.concatenate([*(k for _, k, _ in held), *several]), return_counts=True)
        shared = distinct[counts > 1]
        masks = [(batch, np.isin(k, shared, assume_unique=True)) for batch, k, _ in held]
        return _table(ANSWERED, [(batch, shard, np.packbits(m).tobytes()) for batch, m in masks if m.any()])

    shard, held = None, []
    for row in _rows(batches):
        if row["shard"].as_py() != shard and held:
            yield answers(held)
            held = []
        shard = row["shard"].as_py()
        held.append((row["batch"].as_py(), np.frombuffer(row["keys"].as_py(), np.uint32), np.frombuffer(row["several"].as_py(), np.uint8)))
    if held:
        yield answers(held)


def _sent(shards: int):
    """Per batch and shard, the segments whose keys are shared, with the documents they are from."""

    def run(batches):
        for row in _rows(batches):
            answers = {a["shard"]: np.frombuffer(a["shared"], np.uint8) for a in row["answers"].as_py()}
            ids, sizes, data = _texts(row)
            # A document without an id comes after all others.
            ids, offsets = ids.fill_null(np.iinfo(np.int64).max).to_numpy(), np.cumsum(sizes) - sizes
            out, held = [], 0
            for shard, doc, starts, lengths, keys in _by_shard(sizes, data, shards):
                if shard not in answers:
                    continue
                distinct, which = np.unique(keys, return_inverse=True)
                use = np.unpackbits(answers[shard], count=len(distinct)).astype(bool)[which]
                doc, starts, lengths = doc[use], starts[use], lengths[use]
                here, docs = np.unique(doc, return_inverse=True)
                places = np.concatenate([docs, starts, lengths]).astype(np.int32)
                strings = data[_flat(starts + offsets[doc], lengths)]
                packed = (pa.compress(x.tobytes(), _CODEC, asbytes=True) for x in (places, strings))
                out.append((shard, row["batch"].as_py(), len(doc), ids[here].tobytes(), here.astype(np.int32).tobytes(), *packed))
                held += len(out[-1][-1])
                if held >= SENT_AT_ONCE:
                    yield _table(SENT, out)
                    out, held = [], 0
            if out:
                yield _table(SENT, out)

    return run


class Suffixes:
    """Sorted fingerprints of suffixes, each with its document's id, its document's number and its place there."""

    def __init__(self, prints: np.ndarray, *where: np.ndarray, kind: str | None = None):
        order = np.argsort(prints, kind=kind)
        self.prints, self.where = prints[order], [w[order] for w in where]

    def __len__(self) -> int:
        return len(self.prints)

    def take(self, lost: np.ndarray) -> list[np.ndarray]:
        """Remove the marked suffixes and return where they are."""
        gone = [w[lost] for w in self.where]
        self.prints, self.where = self.prints[~lost], [w[~lost] for w in self.where]
        return gone

    def merged(self, other: Suffixes) -> Suffixes:
        # The stable sort merges two sorted runs in one pass.
        both = [np.concatenate(x) for x in zip(self.where, other.where)]
        return Suffixes(np.concatenate([self.prints, other.prints]), *both, kind="stable")


class SuffixIndexes:
    """Suffix arrays in levels of growing size. All suffixes with one fingerprint are of the smallest document that has it."""

    def __init__(self):
        self.levels: list[Suffixes] = []

    def add(self, new: Suffixes) -> list[np.ndarray]:
        """Add a batch; return where the strings are, new or old, that a smaller document holds too."""
        if not len(new):
            return new.where
        first = np.flatnonzero(np.concatenate([[True], new.prints[1:] != new.prints[:-1]]))
        least = np.repeat(np.minimum.reduceat(new.where[0], first), np.diff(first, append=len(new)))
        lost = [new.take(new.where[0] > least)]
        for level in self.levels:
            if not len(level):
                continue
            at = np.minimum(np.searchsorted(level.prints, new.prints), len(level) - 1)
            known, ids = level.prints[at] == new.prints, level.where[0][at]
            earlier = np.unique(new.prints[known & (new.where[0] < ids)])
            lost.append(new.take(known & (new.where[0] > ids)))
            if len(earlier):
                begin, end = (np.searchsorted(level.prints, earlier, side) for side in ("left", "right"))
                gone = np.zeros(len(level), bool)
                gone[_flat(begin, end - begin)] = True
                lost.append(level.take(gone))
        while self.levels and len(self.levels[-1]) < 2 * len(new):
            new = self.levels.pop().merged(new)
        self.levels.append(new)
        return [np.concatenate(x) for x in zip(*lost)]


def _suffixes(row: dict) -> tuple[np.ndarray, ...]:
    """Every string of ``LENGTH`` bytes in the segments of a sent row: its fingerprint and where it is, as in ``Suffixes``."""
    n = row["n"].as_py()
    docs, starts, sizes = np.frombuffer(pa.decompress(row["places"].as_py(), 12 * n, _CODEC, asbytes=True), np.int32).astype(np.int64).reshape(3, n)
    data = pa.decompress(row["data"].as_py(), int(sizes.sum()), _CODEC, asbytes=True)
    count = sizes - LENGTH + 1
    places = _flat(np.cumsum(sizes) - sizes, count)
    _, eight = _words(np.frombuffer(data, np.uint8))
    prints = np.empty(len(places), np.uint64)
    for k in range(0, len(places), AT_ONCE):
        at = places[k : k + AT_ONCE]
        value = np.zeros(len(at), np.uint64)
        for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            value = scramble(value * _MIX + eight[at + offset])
        prints[k : k + AT_ONCE] = value
    doc = np.repeat(docs, count)
    numbers = row["batch"].as_py() << PLACE_BITS | np.frombuffer(row["docs"].as_py(), np.int32).astype(np.int64)
    return prints, np.frombuffer(row["ids"].as_py(), np.int64)[doc], numbers[doc], _flat(starts, count)


def _spans(numbers: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The strings that start at these places, joined to spans of (document, first, end); one row per batch."""
    order = np.lexsort((starts, numbers))
    numbers, starts = numbers[order], starts[order]
    new = np.flatnonzero(np.concatenate([[True], (numbers[1:] != numbers[:-1]) | (np.diff(starts) > 1)]))
    last = np.append(new[1:], len(starts)) - 1
    batch, doc = numbers[new] >> PLACE_BITS, numbers[new] & (1 << PLACE_BITS) - 1
    spans = np.stack([doc, starts[new], starts[last] + LENGTH], axis=1).astype(np.int32)
    cuts = np.flatnonzero(np.diff(batch)) + 1
    return _table(FOUND, [(int(batch[k]), part.tobytes()) for k, part in zip([0, *cuts], np.split(spans, cuts))])


def _matched(batches):
    """Spans that a document with a smaller id holds too; a partition has whole shards, one after another.

    The more batches there are, the less of each is in a shard. So a shard adds
    them in portions of one size, and their number does not grow with the input.
    """
    index, shard, held, size = SuffixIndexes(), None, [], 0

    def added():
        _, numbers, starts = index.add(Suffixes(*map(np.concatenate, zip(*held))))
        if len(starts):
            yield _spans(numbers, starts)

    for row in _rows(batches):
        if held and (size >= SUFFIXES_AT_ONCE or row["shard"].as_py() != shard):
            yield from added()
            held, size = [], 0
        if row["shard"].as_py() != shard:
            index, shard = SuffixIndexes(), row["shard"].as_py()
        held.append(_suffixes(row))
        size += len(held[-1][0])
    if held:
        yield from added()


def _removed(batches):
    for row in _rows(batches):
        ids, sizes, data = _texts(row)
        begin = np.cumsum(sizes) - sizes
        change = np.zeros(len(data) + 1, np.int32)
        for spans in row["spans"].as_py() or ():
            doc, first, end = np.frombuffer(spans, np.int32).astype(np.int64).reshape(-1, 3).T
            np.add.at(change, begin[doc] + first, 1)
            np.add.at(change, begin[doc] + end, -1)
        gone = np.cumsum(change, out=change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        # A run ends with its text, also where the next text begins with one.
        opens[begin[sizes > 0]] = gone[begin[sizes > 0]]
        removed, spans = (np.diff(np.append(np.int32(0), np.cumsum(x, dtype=np.int32))[np.append(begin, len(data))]).astype(np.int64) for x in (gone, opens))
        ends = np.append(0, np.cumsum(sizes - removed)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(removed), pa.array(spans), kept], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes when it lies in a string of ``LENGTH`` bytes that also starts in
    a document with a smaller integer id. Matches are judged on the whole input,
    and never run across documents. Null texts are empty, and an empty table
    gives an empty result. Rows with the same id remove nothing from each other;
    rows without an id come last. Other columns are left out.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    total = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, buckets = total // SHARD_BYTES + 1, min(total // BATCH_BYTES + 1, MOST_BUCKETS)
    tasks = -(-shards // SHARDS_PER_TASK)
    texts = stored_in_buckets(source.mapInArrow(_batched, TEXTS), "batch", buckets, "texts")

    def by_batch(df: DataFrame, column) -> DataFrame:
        return df.repartition(buckets, "batch").groupBy("batch").agg(F.collect_list(column)).toDF("batch", "found").hint("shuffle_hash")

    def by_shard(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "shard").sortWithinPartitions("shard")

    answers = by_shard(texts.mapInArrow(_offered(shards), OFFERED)).mapInArrow(_answered, ANSWERED)
    wanted = texts.join(by_batch(answers, F.struct("shard", "shared")).withColumnRenamed("found", "answers"), "batch")
    found = stored(by_shard(wanted.mapInArrow(_sent(shards), SENT)).mapInArrow(_matched, FOUND), "repeats")
    return texts.join(by_batch(found, "spans").withColumnRenamed("found", "spans"), "batch", "left").mapInArrow(_removed, RESULT)
