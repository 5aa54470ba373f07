"""Exact top-k lexical search of a table of documents, in buckets of vectors by length.

A document is a vector of weighted impacts, one for each term it shares with the
queries, and a query is a vector with a one for each of its terms; their product
is the score. A task orders its documents by the length of their vectors and
cuts them into buckets. No document of a bucket scores more than the query's
length times that of the bucket's longest vector (Cauchy-Schwarz), which ends a
query's search once vectors are too short. Before that, a document's coordinates
for the query's heaviest terms, with the same bound on all others and with the
largest coordinates of the bucket, tell whether it can still be among the best. Those that can are scored in 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.columns import alphanumeric_words
from skyledger.llm.storage import stored

#: Query terms, with repeats among queries, that are searched for at once. More queries take further passes.
TERMS_AT_ONCE = 100_000
#: Documents in a bucket.
BUCKET = 1024
#: A first search over one in so many documents gives each query a score that its best ones must reach.
SCOUTED = 64
#: Share of a query's total weight that its heaviest terms hold; these are looked up in all documents of a bucket.
HEAVY = 0.95
#: Bounds are rounded; a margin keeps documents that reach a score exactly.
MARGIN = 1 + 1e-9
_LAST = np.iinfo(np.int64).max


class Queries:
    """The terms of several queries, numbered."""

    def __init__(self, queries: list[tuple[object, set[bytes]]]):
        self.ids = [i for i, _ in queries]
        self.terms = {t: k for k, t in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
        self.of = [np.array(sorted(self.terms[t] for t in terms), np.int64) for _, terms in queries]


def _in_portions(queries: DataFrame, query_id: str, text: str) -> Iterator[Queries]:
    """All queries with a term, a bounded number of terms at a time. Rows of one id are one query."""
    rows = queries.groupBy(F.col(f"`{query_id}`").alias("id")).agg(F.collect_list(F.col(f"`{text}`")).alias("texts"))
    held, size = [], 0
    for row in rows.toLocalIterator():
        terms = {w for t in row["texts"] for w in alphanumeric_words(t)}
        if terms:
            held.append((row["id"], terms))
            size += len(terms)
        if size >= TERMS_AT_ONCE:
            yield Queries(held)
            held, size = [], 0
    if held:
        yield Queries(held)


def _counted(shared):
    """Length of each document with a term, and how often it holds each query term."""

    def run(batches):
        get, size = shared.value.terms.get, len(shared.value.terms)
        for batch in batches:
            ids, lengths, found = [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = alphanumeric_words(text.as_py())
                if words:
                    codes = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                    found.append(codes[codes >= 0] + len(ids) * size)
                    ids.append(doc_id)
                    lengths.append(len(words))
            if ids:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(len(ids) + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(np.int32))) for v in (keys % size, counts)]
                yield pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], pa.int64()), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "counts"])

    return run


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What each count of a term adds for every unit of the term's weight; less in documents longer than the mean."""
    norm = 50 + 50 * lengths * documents // words
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents contain."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The best documents of one query so far, equal scores by id."""

    def __init__(self, k: int, least: int):
        self.k, self.least = k, least
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = max(self.least, int(self.scores[-1]))


class Bucket:
    """Documents of similar vector length, as a table of weighted impacts by term and document."""

    def __init__(self, ids: np.ndarray, squares: np.ndarray, terms: np.ndarray, owners: np.ndarray, values: np.ndarray, size: int):
        self.ids, self.squares = ids, squares
        self.values = np.zeros((size, len(ids)), np.int64)
        self.values[terms, owners] = values
        self.largest = self.values.max(axis=1)

    def search(self, heavy: np.ndarray, light: np.ndarray, best: Best) -> None:
        """Scores the documents that can be among the best, by what they have of the heavy terms."""
        found = self.values[heavy]
        score = found.sum(axis=0)
        found = found.astype(float)
        left = np.maximum(self.squares - np.einsum("ij,ij->j", found, found), 0)
        more = np.minimum(np.sqrt(len(light) * left), self.largest[light].sum())
        able = np.flatnonzero((score + more) * MARGIN >= best.least)
        if len(able):
            best.add(score[able] + self.values[np.ix_(light, able)].sum(axis=0), self.ids[able])


def _searched(shared, weights: np.ndarray, documents: int, words: int, k: int, least: list[int], size: int):
    """The best documents of a task for each query."""

    def run(batches):
        queries = shared.value
        plans = []
        for terms in queries.of:
            terms = terms[np.argsort(-weights[terms], kind="stable")]
            held = np.cumsum(weights[terms])
            heavy = int(np.searchsorted(held, HEAVY * held[-1])) + 1
            plans.append((terms[:heavy], terms[heavy:]))
        best = [Best(k, max(1, n)) for n in least]
        for batch in batches:
            counts = [len(x) for x in batch.column("terms")]
            terms = batch.column("terms").flatten().to_numpy().astype(np.int64)
            owners = np.repeat(np.arange(batch.num_rows), counts)
            values = impacts(batch.column("counts").flatten().to_numpy().astype(np.int64), batch.column("length").to_numpy()[owners], documents, words) * weights[terms]
            squares = np.bincount(owners, values.astype(float) ** 2, batch.num_rows)
            ids = batch.column("doc_id").fill_null(_LAST).to_numpy()
            order = np.argsort(-squares, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            by_place = np.argsort(place[owners], kind="stable")
            terms, values, at = terms[by_place], values[by_place], place[owners][by_place]
            for first in range(0, batch.num_rows, size):
                longest = float(np.sqrt(squares[order[first]]))
                alive = [i for i, plan in enumerate(plans) if np.sqrt(len(plan[0]) + len(plan[1])) * longest * MARGIN >= best[i].least]
                if not alive:
                    break
                members = order[first : first + size]
                a, b = np.searchsorted(at, [first, first + size])
                bucket = Bucket(ids[members], squares[members], terms[a:b], at[a:b] - first, values[a:b], len(weights))
                for i in alive:
                    bucket.search(*plans[i], best[i])
        for i, found in enumerate(best):
            if len(found.ids):
                ids = pa.array(found.ids, mask=found.ids == _LAST)
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(ids), pa.int32()), ids, pa.array(found.scores)], names=["query", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _portion(docs: DataFrame, queries: Queries, k: int, bucket: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    vectors = stored(docs.mapInArrow(_counted(shared), "doc_id long, length long, terms array<int>, counts array<int>"), "vectors")
    documents, words = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(len(queries.terms))], np.int64)

    def search(part: DataFrame, least: list[int]) -> DataFrame:
        return _ranked(part.mapInArrow(_searched(shared, weights, documents, words, k, least, bucket), "query int, doc_id long, score long"), k)

    # What the k-th best of any documents scores, the k best of all reach too.
    scouted = search(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCOUTED)) == 0), [1] * len(queries.ids))
    reached = {r["query"]: r["score"] for r in scouted.where(F.col("rank") == k).collect()}
    return search(vectors, [reached.get(i, 1) for i in range(len(queries.ids))])


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text", bucket: int = BUCKET) -> DataFrame:
    """The ``k`` best documents of every query: its id, ``rank`` from 1, ``doc_id`` and ``score``, above 0.

    Terms are lower-cased (A-Z) runs of letters, digits and characters beyond
    ASCII. Rarer terms weigh more, repeats count ever less, and long documents
    are discounted. Equal scores rank by ascending integer id, rows without an
    id last. Repeated rows are documents of their own. Texts that are null or
    have no term match nothing; queries without a match have no rows. Query rows
    of one id are one query with the terms of all. Other columns are left out.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = queries.schema[query_id].dataType.simpleString()
    schema = f"query int, `{query_id}` {kind}"
    result = docs.sparkSession.createDataFrame([], f"`{query_id}` {kind}, rank int, doc_id long, score long")
    for portion in _in_portions(queries, query_id, query_text):
        names = docs.sparkSession.createDataFrame(list(enumerate(portion.ids)), schema)
        found = _portion(source, portion, k, bucket).join(F.broadcast(names), "query")
        result = result.unionByName(found.select(F.col(f"`{query_id}`"), "rank", "doc_id", "score"))
    return result
