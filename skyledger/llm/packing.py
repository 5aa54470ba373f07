"""Packing of tokenised documents into fixed windows.

Documents are cut to whole windows and one rest. Within each partition the
rests are combined: all shallow combinations of length classes that fill a
window are listed, non-negative least squares finds how often each must be used
to consume the histogram of rests, the counts are rounded down, and what is
left is packed greedily, cutting a rest where a window ends.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm.columns import texts

#: Pre-tokenisation of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Width of a length class, as a share of the window.
CLASSES = 64
SEQUENCES_PER_PARTITION = 1 << 36

PIECE_FIELDS = [("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]


def byte_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Token bytes to id from a byte-level BPE file, whose ids follow the order of merges.

    The file writes each byte as a printable character: printable Latin-1 bytes
    as themselves, the others from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}


def encoder(tokenizer: dict) -> Callable[[str], list[int]]:
    """Text to ids. Where the text holds an added token, the longest if there are several, that token's id stands for it."""
    encode = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=byte_ranks(tokenizer), special_tokens={})._core_bpe.encode_ordinary
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    if not added:
        return encode
    mark = re.compile("|".join(re.escape(t) for t in sorted(added, key=len, reverse=True)))

    def run(text: str) -> list[int]:
        ids, at = [], 0
        for found in mark.finditer(text):
            ids += encode(text[at : found.start()])
            ids.append(added[found[0]])
            at = found.end()
        return ids + encode(text[at:]) if at else encode(text)

    return run


@cache
def combinations(classes: int = CLASSES) -> np.ndarray:
    """Rows of class counts: every pair and triple of classes whose upper bounds sum to a window."""
    rows = []
    for a in range(1, classes):
        for b in range(a, classes - a + 1):
            rest = classes - a - b
            if rest == 0 or rest >= b:
                row = np.zeros(classes + 1)
                for c in (a, b, rest):
                    row[c] += c > 0
                rows.append(row[1:])
    return np.array(rows)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that nearly minimises |a x - b|, by accelerated projected gradient steps."""
    gram, target = a.T @ a, a.T @ b
    rate = 1 / np.linalg.norm(a, 2) ** 2
    x = y = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - rate * (gram @ y - target))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


def pack_rests(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (index, start, length) that hold every token of the rests once.

    ``lengths`` are between 1 and ``window`` - 1. All sequences but the last are
    full or short of a full one by less than a class per piece.
    """
    width = -(-window // CLASSES)
    kind = -(-lengths // width)
    order = np.lexsort((lengths, kind))
    stacks = {k: part.tolist() for k, part in zip(*_split(order, kind[order]))}
    table = combinations()
    histogram = np.bincount(kind, minlength=CLASSES + 1)[1 : CLASSES + 1].astype(float)
    counts = np.floor(non_negative_least_squares(table.T, histogram) + 1e-6).astype(int) if len(lengths) else np.zeros(len(table), int)
    packed = []
    for k in np.argsort(-counts, kind="stable"):
        if not counts[k]:
            break
        members = np.repeat(np.arange(1, CLASSES + 1), table[k].astype(int)).tolist()
        for _ in range(counts[k]):
            if any(len(stacks.get(m, ())) < members.count(m) for m in members):
                break
            # The longest of one class goes with the shortest of another.
            taken = [stacks[m].pop(-1 if i % 2 else 0) for i, m in enumerate(members)]
            packed.append([(i, 0, int(lengths[i])) for i in taken])
    current, room = [], window
    for i in sorted((i for s in stacks.values() for i in s), key=lambda i: (-lengths[i], i)):
        start, left = 0, int(lengths[i])
        while left:
            size = min(left, room)
            current.append((i, start, size))
            start, left, room = start + size, left - size, room - size
            if not room:
                packed.append(current)
                current, room = [], window
    return [*packed, *([current] if current else [])]


def _split(values: np.ndarray, keys: np.ndarray):
    """Runs of equal sorted keys: the keys, and the values of each."""
    if not len(keys):
        return [], []
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.r_[0, cuts]].tolist(), np.split(values, cuts)


def _packer(shared, key: str, text: str, window: int, end_id: int):
    def run(batches):
        encode = encoder(json.loads(shared.value))
        sequence = (TaskContext.get().partitionId()) * SEQUENCES_PER_PARTITION
        fields = {"key": [], "start": [], "length": [], "ids_crc32": [], "doc_tokens": [], "sequence_id": [], "offset": []}
        rests: list[tuple] = []

        def add(name, start, ids, total, at, offset):
            for column, value in zip(fields.values(), (name, start, len(ids) // 4, zlib.crc32(ids), total, at, offset)):
                column.append(value)

        def flush():
            nonlocal fields
            out = pa.RecordBatch.from_arrays([pa.array(fields["key"], key_type), *(pa.array(v, pa.int64()) for k, v in fields.items() if k != "key")], names=[key, *list(fields)[1:]])
            fields = {k: [] for k in fields}
            return out

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(key).type
            for name, value in zip(batch.column(key).to_pylist(), texts(batch, text)):
                tokens = encode(value) if value else []
                tokens.append(end_id)
                ids = np.array(tokens, "<u4").tobytes()
                whole = len(tokens) // window * window
                for start in range(0, whole, window):
                    add(name, start, ids[4 * start : 4 * (start + window)], len(tokens), sequence, 0)
                    sequence += 1
                if whole < len(tokens):
                    rests.append((name, whole, ids[4 * whole :], len(tokens)))
            yield flush()
        for pieces in pack_rests(np.array([len(r[2]) // 4 for r in rests], int), window):
            offset = 0
            for i, start, size in pieces:
                name, first, ids, total = rests[i]
                add(name, first + start, ids[4 * start : 4 * (start + size)], total, sequence, offset)
                offset += size
            sequence += 1
        yield flush()

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text", window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    A document is its token ids and ``end_id``; a null text is empty and so just
    ``end_id``. Returns the key, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32`` (of the piece's ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Repeated keys and null keys are documents of their own. Other
    columns are left out. An empty table gives no rows.

    ``tokenizer_file`` is a byte-level BPE file, by default byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names; the driver reads it and ships it to the
    executors. Each partition is packed by itself, from counts and rests that
    fit its task, so nothing is shuffled and a rerun task gives the same rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([docs.schema[key], *(T.StructField(n, t) for n, t in PIECE_FIELDS)])
    return docs.select(key, text).mapInArrow(_packer(shared, key, text, window, end_id), schema)
