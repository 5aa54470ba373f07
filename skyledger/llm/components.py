"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

#: Links that a task joins at once, which bounds its memory.
LINKS_AT_ONCE = 1 << 18


def smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each of the nodes 0 to ``nodes`` - 1 reaches over the links."""
    root = np.arange(nodes)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (above := root[root]).tobytes() != root.tobytes():
            root = above


def _stars(at_once: int):
    """For every end of the links read so far, itself and the smallest node it reaches over them."""

    def run(batches):
        held, size = [], 0

        def joined():
            links = pa.Table.from_batches(held)
            ends = pa.chunked_array([*links["a"].chunks, *links["b"].chunks]).combine_chunks().dictionary_encode()
            order = pc.sort_indices(ends.dictionary)
            rank = np.empty(len(order), np.int64)
            rank[order.to_numpy()] = np.arange(len(order))
            codes = rank[ends.indices.to_numpy()]
            nodes = ends.dictionary.take(order)
            root = smallest_reachable(codes[: len(links)], codes[len(links) :], len(nodes))
            return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], names=["a", "b"])

        for batch in batches:
            if held and size + batch.num_rows > at_once:
                yield joined()
                held, size = [], 0
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield joined()

    return run


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(``node``, ``component``) for every end of the links (``a``, ``b``); a component is its smallest node.

    Every task first replaces its links by stars around the smallest nodes, in
    portions of ``at_once`` links. When more links than that are left, each node
    points at its smallest neighbour, pointers are followed to their roots, and
    the links between roots, at most half as many nodes, are solved in the same
    way. Links with a null end or with the same node at both ends are left out.
    """
    links = links.select("a", "b").where("a != b")
    stars = stored(links.mapInArrow(_stars(at_once), links.schema).where("a != b"), "links")
    if stars.count() <= at_once:
        return stored(stars.coalesce(1).mapInArrow(_stars(at_once), links.schema).toDF("node", "component"), "labels")
    both = stars.union(stars.select("b", "a"))
    parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "parents")
    while True:
        above = parents.select(F.col("node").alias("component"), F.col("component").alias("above"))
        jumped = stored(parents.join(above, "component").select("node", F.col("above").alias("component"), (F.col("above") != F.col("component")).alias("moved")), "parents")
        parents = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            break
    of = lambda end: parents.select(F.col("node").alias(end), F.col("component").alias(f"root_{end}"))
    between = stars.join(of("a"), "a").join(of("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).where("a != b").distinct()
    roots = connected_components(between, at_once).select(F.col("node").alias("component"), F.col("component").alias("root"))
    return stored(parents.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component")), "labels")
