"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are one node. Nodes that agree on a band of
their MinHash signatures are candidates. A candidate pair's signatures are
compared batch by batch, and the pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below
``MISS``. Survivors are verified on their full shingle sets.

Groups of copies are never expanded into all pairs. Nodes are first compared
with the most connected node of their buckets, their hub, which in a group of
near copies is the text that the others were made from. After that only nodes of
different components are compared, with ever more nodes of a bucket until all are
covered. Two tests are part of the join that finds such pairs. One bit of each
hash travels with the buckets and gives a first posterior bound. And two copies
of one hub that each changed too much can only be similar if they share enough
changes, words that they added or dropped alike. They meet in a bucket of their
rarest common change, if enough of their other changes are as common. So a change
that a whole group shares, as when its hub is an edited copy itself, brings no
pairs of its own.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.shingles import WordHashes, scramble, shingle_set
from skyledger.llm.storage import stored

#: A pair at a similarity of 0.8 shares no band with probability (1 - 0.8 ** 6) ** 48, one in two million;
#: one at 0.35, of texts around a common passage, shares one in twelve times.
BANDS, BAND_ROWS = 48, 6
#: Hashes of the signature that verification compares.
HASHES = 128
BATCH = 16
#: Posterior probability of a link below which a candidate pair is given up.
MISS = 1e-6
#: Similarity to a hub, in percent, from which a node is described by what it changed.
AROUND = 50
#: Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 1024
#: Nodes whose keys, 60 bytes each, may be broadcast to fetch their texts; more are joined by a shuffle.
BROADCAST_NODES = 250_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of hashed shingles."""
    values = shingles.astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(values), BLOCK):
        block = np.multiply.outer(_FACTORS, values[at : at + BLOCK])
        block += _SHIFTS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands differ."""
    rows = values.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def sketch(values: np.ndarray) -> tuple[int, int]:
    """One bit of each hash that verification compares. Equal hashes agree, others by half."""
    bits = np.packbits((values[:HASHES] * np.uint32(0x9E3779B1)) >> np.uint32(31))
    return tuple(bits.view(np.int64).tolist())


def fewest_matches(compared: int, threshold: float, miss: float = MISS) -> int:
    """Matches below which a pair is pruned after ``compared`` hashes.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m of n matches is that of at most m successes in n + 1 trials of t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared + 1


def _fingerprints(size: int):
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes, signatures, bands, bits = [], [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), size, hashes)
                sizes.append(len(found))
                values = signature(found) if len(found) else None
                nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(None if values is None else values[:HASHES].tobytes())
                bands.append(None if values is None else band_keys(values))
                bits.append(None if values is None else sketch(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "digest", "n_shingles", "node", "signature", "bands", "bits"],
            )

    return run


def _pruned(threshold: float):
    steps = [(n, fewest_matches(n, threshold)) for n in range(BATCH, HASHES + 1, BATCH)]

    def run(batches):
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, HASHES) for c in ("sa", "sb")] if batch.num_rows else []
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, int)
            for n, fewest in steps if batch.num_rows else []:
                part = slice(n - BATCH, n)
                matches[alive] += (sides[0][alive, part] == sides[1][alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _verified(size: int, threshold_percent: int):
    def run(batches):
        hashes = WordHashes()
        last, of_b = None, None
        for batch in batches:
            keep = []
            b_nodes = batch.column("b").to_pylist()
            for i, (node, a, b) in enumerate(zip(b_nodes, batch.column("ta"), batch.column("tb"))):
                if node != last:  # rows come in runs of the same b
                    last, of_b = node, shingle_set(b.as_py(), size, hashes)
                of_a = shingle_set(a.as_py(), size, hashes)
                shared = len(np.intersect1d(of_a, of_b, assume_unique=True))
                if 100 * shared >= threshold_percent * (len(of_a) + len(of_b) - shared):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


def _changes(size: int, threshold_percent: int):
    """How the node ``a`` differs from its hub ``b``, and whether the two are linked."""

    def run(batches):
        hashes = WordHashes()
        last, hub = None, None
        for batch in batches:
            rows = []
            for b, ta, tb in zip(batch.column("b").to_pylist(), batch.column("ta"), batch.column("tb")):
                if b != last:
                    last, hub = b, shingle_set(tb.as_py(), size, hashes)
                own = shingle_set(ta.as_py(), size, hashes)
                changes = np.setxor1d(own, hub, assume_unique=True)
                union = (len(own) + len(hub) + len(changes)) // 2
                shared = union - len(changes)
                around = 100 * shared >= AROUND * union
                rows.append((100 * shared >= threshold_percent * union, changes.view(np.int64) if around else None))
            linked, changed = zip(*rows) if rows else ((),) * 2
            arrays = [pa.array(linked, pa.bool_()), pa.array(changed, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *arrays], names=["a", "b", "linked", "changes"])

    return run


class Verifier:
    """Compares pairs (``a``, ``b``) of nodes, first by signature and then by text."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, members: DataFrame, size: int, threshold_percent: int):
        self.size, self.threshold_percent = size, threshold_percent
        wanted = stored(nodes.select("node", "digest").join(members.select("node").distinct(), "node"), "wanted")
        keys = F.broadcast(wanted) if wanted.count() <= BROADCAST_NODES else wanted
        texts = docs.join(keys, "digest").groupBy("node").agg(F.first("text").alias("text"))
        #: Signature and text of each node that shares a bucket with another.
        self.candidates = stored(nodes.select("node", "signature").join(texts, "node"), "candidates")

    def _of(self, side: str, column: str) -> DataFrame:
        return self.candidates.select(F.col("node").alias(side), F.col(column).alias(f"{column[0]}{side}"))

    def _likely(self, pairs: DataFrame, threshold_percent: int) -> DataFrame:
        """The pairs that may have this similarity, with their texts."""
        signed = pairs.join(self._of("a", "signature"), "a").join(self._of("b", "signature"), "b").select("a", "b", "sa", "sb")
        likely = stored(signed.mapInArrow(_pruned(threshold_percent / 100), "a binary, b binary"), "likely")
        return likely.join(self._of("a", "text"), "a").join(self._of("b", "text"), "b").select("a", "b", "ta", "tb")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        return self._likely(pairs, self.threshold_percent).mapInArrow(_verified(self.size, self.threshold_percent), "a binary, b binary")

    def changes(self, pairs: DataFrame) -> DataFrame:
        """The shingles that only one has of each node, the first of a pair, and its hub, the second."""
        schema = "a binary, b binary, linked boolean, changes array<long>"
        return stored(self._likely(pairs, AROUND).mapInArrow(_changes(self.size, self.threshold_percent), schema), "changes")


def _members(nodes: DataFrame) -> DataFrame:
    """(``bucket``, ``node``, ``n``) for the buckets of two nodes or more."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    return stored(_shared(buckets), "members")


def _shared(buckets: DataFrame) -> DataFrame:
    return buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket").select("bucket", "node", "n")


def _hubs(members: DataFrame) -> DataFrame:
    """Each node (``a``) with its hub (``b``): of all nodes in its buckets the one whose own buckets are fullest."""
    crowds = members.groupBy("node").agg(F.sum("n").alias("crowd"))
    crowded = members.select("node", "bucket").join(crowds, "node")
    tops = crowded.groupBy("bucket").agg(F.max(F.struct("crowd", "node")).alias("top"))
    return stored(members.select("node", "bucket").join(tops, "bucket").groupBy(F.col("node").alias("a")).agg(F.max("top").alias("top")).select("a", F.col("top.node").alias("b")), "hubs")


def _may_link(threshold_percent: int):
    """Whether nodes x and y (named with a ``b`` at the end) may be similar, as far as what travels with them tells."""
    same = lambda name: (F.col(name), F.col(f"{name}b"))
    differing = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in (same("low"), same("high")))
    # Bits agree for equal hashes and for half of the others.
    close = differing <= HASHES - fewest_matches(HASHES, (1 + threshold_percent / 100) / 2)
    (hub, other), (size, size_b), (changed, changed_b), (alike, alike_b) = map(same, ("hub", "size", "changed", "alike"))
    # Two copies of a hub differ in all their changes but the common ones.
    apart = (100 + threshold_percent) * (changed + changed_b - 2 * F.least(alike, alike_b)) > (100 - threshold_percent) * (size + size_b)
    return close & ~F.coalesce((hub == other) & apart, F.lit(False))


def _shared_changes(around: DataFrame) -> DataFrame:
    """A bucket for each change that several copies of a hub share.

    ``alike`` bounds the common changes of two nodes whose rarest one is this:
    the number of a node's shared changes that are no rarer.
    """
    changes = around.select("node", "hub", F.explode("changes").alias("change")).select("node", F.xxhash64("hub", "change").alias("bucket"))
    rarest_last = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("bucket"))
    return _shared(changes).withColumn("alike", F.row_number().over(rarest_last))


def _groups(nodes: DataFrame, members: DataFrame, verifier: Verifier) -> DataFrame:
    """(``node``, ``component``) of all linked nodes, as all links between them would group them."""
    hubs = _hubs(members)
    changes = verifier.changes(hubs.where("a != b"))
    links = stored(changes.where("linked").select("a", "b"), "verified")
    around = changes.where("changes IS NOT NULL").select(F.col("a").alias("node"), F.col("b").alias("hub"), F.size("changes").alias("changed"), "changes")
    centres = hubs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("hub"), F.lit(0).alias("changed"))
    bits = [F.col("bits")[k].alias(name) for k, name in enumerate(("low", "high"))]
    facts = nodes.select("node", F.col("n_shingles").alias("size"), *bits).join(around.drop("changes").unionByName(centres), "node", "left")
    both = members.withColumn("alike", F.lit(0)).unionByName(_shared_changes(around))
    # A node's place in [0, 1) decides when it is compared with all others of its buckets.
    place = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / float(1 << 40)
    members = stored(both.join(facts, "node").withColumn("place", place), "described")
    told = ["low", "high", "hub", "size", "changed", "alike", "label"]
    covered = 0
    while True:
        labels = connected_components(links)
        now = members.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
        mixed = now.groupBy("bucket").agg((F.min("label") != F.max("label")).alias("mixed")).where("mixed").select("bucket")
        now = stored(now.where(F.col("n") > covered).join(mixed, "bucket"), "open")
        if now.isEmpty():
            return labels
        reach = 16 * covered or 4
        chosen = (F.col("place") * F.col("n") < reach) & (F.col("place") * F.col("n") >= covered)
        pivots = now.where(chosen).select("bucket", F.col("node").alias("b"), *[F.col(c).alias(f"{c}b") for c in told])
        found = now.join(pivots, "bucket").where((F.col("label") != F.col("labelb")) & _may_link(verifier.threshold_percent))
        pairs = found.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
        links = stored(links.union(verifier.links(pairs)), "verified")
        members, covered = now.drop("label"), reach


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, threshold_percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (of its text), ``n_shingles``, ``component`` and ``component_id``.

    Documents whose sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_percent`` are linked; ``component_id`` is
    the smallest id reachable over links, and ``component`` names the group.
    Words are lower-cased (A-Z) and stand between white space. A shorter text
    is one shingle. Null texts and texts without words are linked with nothing:
    their ``component`` is null and their ``component_id`` their own id. Rows
    without an id take part; a group of such rows only has no ``component_id``.
    Other columns are left out.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn("digest", F.md5("text"))
    prints = stored(
        source.mapInArrow(_fingerprints(shingle_words), f"doc_id {docs.schema[doc_id].dataType.simpleString()}, digest string, n_shingles long, node binary, signature binary, bands array<long>, bits array<long>"),
        "fingerprints",
    )
    nodes = stored(
        prints.where("node is not null").groupBy("node").agg(F.min("digest").alias("digest"), F.first("signature").alias("signature"), F.first("bands").alias("bands"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id")), "nodes"
    )
    members = _members(nodes)
    verifier = Verifier(source.select("digest", "text"), nodes, members, shingle_words, threshold_percent)
    labels = _groups(nodes, members, verifier)
    grouped = nodes.select("node", "doc_id").join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "doc_id")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members_of = stored(grouped.select("node", "component").join(smallest, "component"), "groups")
    found = prints.select("doc_id", "digest", "n_shingles", "node").join(members_of, "node", "left")
    return found.select("doc_id", "digest", "n_shingles", "component", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Columns stay as they are. Documents without words all stay. Of rows with
    the same id and text one stays.
    """
    found = near_duplicates(docs, doc_id, text, **how).where("component is not null")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")
    rows = found.groupBy("component", "doc_id", "digest").agg(F.count("*").alias("n"))
    keepers = rows.groupBy("component").agg(F.min_by(F.struct("doc_id", "digest", "n"), rank).alias("k"))
    kept = stored(keepers.select(F.col("k.doc_id").alias("_kept_id"), F.col("k.digest").alias("_kept_digest"), F.col("k.n").alias("_copies")), "kept")
    here = F.col(f"`{doc_id}`").eqNullSafe(F.col("_kept_id")) & (F.md5(F.col(f"`{text}`")) == F.col("_kept_digest"))
    names = [F.col(f"`{c}`") for c in docs.columns]
    chosen = docs.join(kept, here)
    once = chosen.where("_copies = 1").select(*names)
    repeated = chosen.where("_copies > 1").dropDuplicates(["_kept_id", "_kept_digest"]).select(*names)
    empty = docs.where(F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$"))
    return once.unionByName(repeated).unionByName(empty)
