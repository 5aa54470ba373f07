"""Removal of benchmark passages from training text.

A generalised suffix automaton of all test items is broadcast, and each
document's words stream through it. At every word the automaton gives the
length of the longest passage ending there that some item also holds; where
that reaches ``window`` words, the passage is marked.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.columns import alphanumeric_words, extend, texts, with_fields, without
from skyledger.session import checkpoint_dir

#: Item words in one automaton. A benchmark beyond this is matched in several passes.
AUTOMATON_WORDS = 400_000
#: Longer items are cut to overlapping pieces of this many words.
PIECE_WORDS = 20_000
#: Stands for removed text. It counts as a word, so that what is left of it and
#: right of it never forms a benchmark passage anew.
ELISION = " … "

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


class PassageAutomaton:
    """Suffix automaton of several word sequences that knows which items hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._append(last, code)
        self._mark(coded)

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, code: int) -> int:
        """The state for the words of ``state`` followed by ``code``, cloned if it also stands for longer ones."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _append(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _mark(self, coded: list[tuple[str, list[int]]]) -> None:
        n = len(self.link)
        #: By state: the state of its last ``window`` words, and the nearest one that is a whole short item.
        self.tail, self.short = [-1] * n, [-1] * n
        self.holders: dict[int, set[str]] = {}
        self.whole: dict[int, tuple[int, set[str]]] = {}
        paths = []
        for name, codes in coded:
            state, path = 0, []
            for code in codes:
                state = self.next[state][code]
                path.append(state)
            paths.append((name, path))
            if len(path) < self.window:
                self.whole.setdefault(state, (len(path), set()))[1].add(name)
        for state in sorted(range(1, n), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[state] >= self.window:
                self.tail[state] = state if self.length[above] < self.window else self.tail[above]
            self.short[state] = state if state in self.whole else self.short[above]
        for name, path in paths:
            for state in path[self.window - 1 :]:
                self.holders.setdefault(self.tail[state], set()).add(name)
        self.shortest = min([self.window, *(length for length, _ in self.whole.values())])
        pairs = {(a << 32) | b for _, codes in coded for a, b in zip(codes, codes[1:])}
        self.pairs = np.sort(np.fromiter(pairs, np.int64, len(pairs)))

    def _runs(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches whose neighbouring words are all neighbours in some item: longest matches of two words and more lie within."""
        known = codes >= 0
        linked = np.zeros(len(codes) + 1, bool)
        if len(codes) > 1 and len(self.pairs):
            at = np.flatnonzero(known[:-1] & known[1:])
            pair = (codes[at] << 32) | codes[at + 1]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            linked[at[self.pairs[place] == pair] + 1] = True
        starts = np.flatnonzero(known & ~linked[:-1])
        ends = np.flatnonzero(known & ~linked[1:]) + 1
        long = ends - starts >= self.shortest
        return zip(starts[long].tolist(), ends[long].tolist())

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by item passages, sorted and apart, and the items that hold one of them."""
        codes = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        found: list[list[int]] = []
        items: set[str] = set()
        for start, end in self._runs(codes):
            state = length = 0
            for i, code in enumerate(codes[start:end].tolist(), start + 1):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if code not in self.next[state]:
                    continue
                state = self.next[state][code]
                length += 1
                if length >= self.window:
                    items |= self.holders[self.tail[state]]
                    _add(found, i - length, i)
                short = self.short[state]
                while short > 0:
                    size, names = self.whole[short]
                    if size <= length:
                        items |= names
                        _add(found, i - size, i)
                    short = self.short[self.link[short]]
        return merged(found), items


def _add(found: list[list[int]], first: int, end: int) -> None:
    if found and found[-1][0] <= first <= found[-1][1]:
        found[-1][1] = max(found[-1][1], end)
    else:
        found.append([first, end])


def merged(spans) -> list[tuple[int, int]]:
    """Spans sorted, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return [(a, b) for a, b in out]


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without these word spans, each replaced by an ellipsis."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.lower())]
    out, at = [], 0
    for first, end in spans:
        out.append(data[at : places[first][0]].decode().rstrip())
        at = places[end - 1][1]
    return ELISION.join([*out, data[at:].decode().lstrip()]).strip()


def _pieces(window: int):
    def run(batches):
        for batch in batches:
            names, bodies, sizes = [], [], []
            for name, text in zip(texts(batch, "item"), texts(batch, "text")):
                words = alphanumeric_words(text)
                for at in range(0, max(1, len(words) - window + 1) if words else 0, PIECE_WORDS):
                    piece = words[at : at + PIECE_WORDS + window - 1]
                    names.append(name)
                    bodies.append(b" ".join(piece).decode())
                    sizes.append(len(piece))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(bodies, pa.string()), pa.array(sizes, pa.int64())], names=["item", "words", "size"])

    return run


#: One automaton per worker process, under the name of the pass that built it.
_BUILT: dict[str, PassageAutomaton] = {}


def _matcher(shared, key: str, window: int, text_column: str, first_pass: bool):
    def run(batches):
        if key not in _BUILT:
            _BUILT.clear()
            _BUILT[key] = PassageAutomaton([(i, w.encode().split()) for i, w in shared.value], window)
        automaton = _BUILT[key]
        for batch in batches:
            n_words, spans, items = [], [], []
            earlier = [] if first_pass else zip(batch.column("matched_spans").to_pylist(), batch.column("matched_items").to_pylist())
            for text in texts(batch, text_column):
                words = alphanumeric_words(text)
                found, names = automaton.match(words)
                n_words.append(len(words))
                spans.append(found)
                items.append(names)
            for k, (old, names) in enumerate(earlier):
                spans[k] = merged([*spans[k], *((s["first"], s["end"]) for s in old)])
                items[k] = items[k] | set(names)
            yield extend(batch, {
                "n_words": pa.array(n_words, pa.int64()),
                "matched_spans": pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], _ARROW_SPANS),
                "matched_items": pa.array([sorted(n for n in i if n is not None) for i in items], pa.list_(pa.string())),
            })

    return run


def match_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Documents with the passages they share with benchmark items.

    Adds ``n_words``, ``matched_spans`` (word positions, first and end, apart
    and in order) and ``matched_items`` (ids as sorted strings). A passage is
    ``window`` consecutive words of an item, or a whole item of fewer words.
    Null and empty texts have no words and match nothing; items without words
    match nothing; an item without an id marks text but is not named. Columns
    of the added names are replaced.
    """
    spark = docs.sparkSession
    pieces = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).mapInArrow(_pieces(window), "item string, words string, size long")
    total = pieces.agg(F.sum("size")).first()[0] or 0
    passes = -(-total // AUTOMATON_WORDS) or 1
    docs = without(docs, ["n_words", "matched_spans", "matched_items"])
    schema = with_fields(docs.schema, ("n_words", T.LongType()), ("matched_spans", _SPANS), ("matched_items", T.ArrayType(T.StringType())))
    for k in range(passes):
        part = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k).select("item", "words")
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        if k:
            checkpoint_dir(spark)
            docs = docs.checkpoint()
        docs = docs.mapInArrow(_matcher(shared, uuid.uuid4().hex, window, text, k == 0), schema)
    return docs


def _cutter(text_column: str):
    def run(batches):
        for batch in batches:
            cleaned = [cut(t, [(s["first"], s["end"]) for s in found]) if found else t for t, found in zip(texts(batch, text_column), batch.column("matched_spans").to_pylist())]
            at = batch.schema.get_field_index(text_column)
            yield batch.set_column(at, text_column, pa.array(cleaned, batch.schema.field(at).type))

    return run


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", max_coverage: float = 0.5, **how) -> DataFrame:
    """Documents without the benchmark passages in them; columns stay as they are.

    A passage is cut from its document and an ellipsis put in its place. A
    document of which passages cover more than ``max_coverage`` of the words is
    dropped. Documents without a match keep their text byte for byte.
    """
    hit = F.aggregate("matched_spans", F.lit(0), lambda n, s: n + s["end"] - s["first"])
    found = match_passages(docs, items, text, **how).where(hit <= F.col("n_words") * max_coverage)
    clean = found.mapInArrow(_cutter(text), found.schema)
    return clean.select(*[F.col(f"`{c}`") for c in without(docs, ["n_words", "matched_spans", "matched_items"]).columns])
