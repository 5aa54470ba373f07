"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are projected on leading principal dimensions and sorted by the
grid cells there, whose edge is the largest distance of a link. The sorted
sequence is cut into blocks. Only blocks whose boxes are near enough are
joined, by halving both sequences and leaving out halves that are too far
apart, down to small products of matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.storage import stored

#: Leading principal dimensions, and the vectors of the sample that they are fitted on.
DIMENSIONS = 8
SAMPLE = 10_000
BLOCK = 512
LEAF = 64


def _units(batches):
    for batch in batches:
        units = []
        for value, label in zip(batch.column("vector"), batch.column("label")):
            values = value.as_py()
            v = np.array(values, float) if values and label.is_valid and None not in values else np.zeros(1)
            size = np.linalg.norm(v)
            units.append((v / size).tobytes() if np.isfinite(size) and size > 0 else None)
        yield batch.select(["vec_id", "label"]).append_column("unit", pa.array(units, pa.binary()))


def _principal(sample: list[bytes]) -> np.ndarray:
    """Orthonormal columns of the leading principal dimensions."""
    rows = np.array([np.frombuffer(b) for b in sample])
    return np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:DIMENSIONS].T


def _cells(axes: dict[int, np.ndarray], edge: float):
    def run(batches):
        for batch in batches:
            places = [np.frombuffer(u) @ axes[len(u) // 8] for u in batch.column("unit").to_pylist()]
            cells = [np.floor(p / edge).astype(np.int32) for p in places]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32()))).append_column("place", pa.array([p.tobytes() for p in places], pa.binary()))

    return run


BLOCKS = "part string, block string, low array<double>, high array<double>, nodes array<string>, copies array<long>, units binary, places binary"


def _blocks(batches):
    """One row for each run of rows with the same block."""
    held: list[dict] = []

    def block():
        places = np.array([np.frombuffer(r["place"]) for r in held])
        row = [held[0]["part"], held[0]["block"], places.min(axis=0), places.max(axis=0), [r["node"] for r in held], [r["copies"] for r in held], b"".join(r["unit"] for r in held), places.tobytes()]
        held.clear()
        types = [pa.string(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["block"] != row["block"]:
                yield block()
            held.append(row)
    if held:
        yield block()


def _in_blocks(ordered: DataFrame) -> DataFrame:
    """Cuts each part, in the order of its cells, into blocks of ``BLOCK`` rows.

    Rows are numbered by the range they are sorted into. The ranges of a part
    are counted to find where each begins, so that blocks are full however many
    ranges there are.
    """
    order = ["part", "cells", "node"]
    ranges = stored(ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).drop("cells"), "sequence")
    span = F.shiftright("row", 33).alias("range")
    before = Window.partitionBy("part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part", span).agg(F.min("row").alias("first"), F.count("*").alias("n")).select("part", "range", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.floor((F.col("row") - F.col("first") + F.col("start")) / BLOCK)
    numbered = ranges.withColumn("range", span).join(starts, ["part", "range"]).withColumn("block", F.concat_ws("#", "part", place.cast("string")))
    return numbered.select("part", "block", "row", "node", "unit", "copies", "place").repartition("block").sortWithinPartitions("block", "row").mapInArrow(_blocks, BLOCKS)


def near_pairs(a, b, places_a, places_b, least: float, reach: float):
    """Index arrays of the pairs with a cosine of at least ``least``, by recursive joins of two sequences."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        pa_, pb_ = places_a[i:j], places_b[k:m]
        gap = np.maximum(0, np.maximum(pa_.min(axis=0) - pb_.max(axis=0), pb_.min(axis=0) - pa_.max(axis=0)))
        if gap @ gap > reach * reach:
            continue
        if j - i <= LEAF and m - k <= LEAF:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= least)
            yield x + i, y + k
        elif j - i >= m - k:
            half = (i + j) // 2
            stack += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            stack += [(i, j, k, half), (i, j, half, m)]


def _joined(least: float, reach: float):
    """Per vector of a pair of blocks, its number of links there, and links that connect what all links connect."""

    def run(batches):
        for batch in batches:
            nodes, links, others = [], [], []
            for r in batch.to_pylist():
                names = [r["nodes_a"], r["nodes_b"]]
                x, y = (np.frombuffer(r[f"units_{s}"]).reshape(len(n), -1) for s, n in zip("ab", names))
                px, py = (np.frombuffer(r[f"places_{s}"]).reshape(len(n), -1) for s, n in zip("ab", names))
                same = r["block_a"] == r["block_b"]
                counts = [np.zeros(len(n), int) for n in names]
                copies = [np.array(r["copies_a"]), np.array(r["copies_b"])]
                group = np.arange(len(x) + len(y))
                for i, k in near_pairs(x, y, px, py, least, reach):
                    if same:
                        i, k = i[i != k], k[i != k]
                    np.add.at(counts[0], i, copies[1][k])
                    if not same:
                        np.add.at(counts[1], k, copies[0][i])
                    ends = k if same else k + len(x)
                    # Only links between groups that are still apart are passed on.
                    while len(apart := np.flatnonzero(group[i] != group[ends])):
                        p = apart[0]
                        group[group == group[ends[p]]] = group[i[p]]
                        nodes.append(names[0][i[p]])
                        others.append(names[1][k[p]])
                        links.append(0)
                for side, count in zip(names, counts):
                    for i in np.flatnonzero(count).tolist():
                        nodes.append(side[i])
                        others.append(None)
                        links.append(int(count[i]))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(links, pa.int64()), pa.array(others, pa.string())], names=["node", "links", "other"])

    return run


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``.

    Vectors with the same label and a cosine of at least ``least`` are linked;
    ``component_id`` is the smallest id reachable. Vectors that are null, empty
    or zero, that hold nulls or values that are not finite, or that have no
    label are linked with nothing, and neither are vectors of different length.
    Equal vectors are joined once and counted as often as they occur. Other
    columns are left out.
    """
    reach = (2 - 2 * least) ** 0.5 + 1e-9
    columns = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").cast("string").alias("label"), F.col(f"`{embedding}`").alias("vector"))
    part = F.concat_ws("/", F.octet_length("unit").cast("string"), "label")
    rows = stored(
        columns.mapInArrow(_units, f"vec_id {columns.schema['vec_id'].dataType.simpleString()}, label string, unit binary")
        .withColumn("part", F.when(F.col("unit").isNotNull(), part))
        .withColumn("node", F.when(F.col("unit").isNotNull(), F.sha2(F.concat(F.encode("part", "UTF-8"), "unit"), 256))),
        "vectors",
    )
    distinct = stored(rows.where("node is not null").groupBy("node").agg(F.first("part").alias("part"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "distinct")
    sizes = [r[0] for r in distinct.select(F.octet_length("unit")).distinct().collect()]
    axes = {}
    for size in sizes:
        sample = distinct.where(F.octet_length("unit") == size).select("unit").limit(SAMPLE).collect()
        axes[size // 8] = _principal([r[0] for r in sample])
    ordered = distinct.select("node", "part", "unit", "copies").mapInArrow(_cells(axes, reach), "node string, part string, unit binary, copies long, cells array<int>, place binary")
    blocks = stored(_in_blocks(ordered), "blocks")
    first = lambda side, more: F.sequence(F.floor(F.col("low")[0] / reach) - more, F.floor(F.col("high")[0] / reach) + more)
    side = lambda s, more: blocks.select("part", F.explode(first(s, more)).alias("cell"), *[F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high")])
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g) <= reach * reach
    pairs = side("a", 0).join(side("b", 1), ["part", "cell"]).where("block_a <= block_b").where(near).select("block_a", "block_b").distinct()
    full = lambda s: blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in ("block", "nodes", "copies", "units", "places")])
    found = stored(pairs.join(full("a"), "block_a").join(full("b"), "block_b").mapInArrow(_joined(least, reach), "node string, links long, other string"), "found")
    counts = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = distinct.select("node", "copies", "vec_id").join(counts, "node", "left").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    result = joined.join(smallest, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(result, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
