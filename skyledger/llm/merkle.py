"""A manifest that proves which records a dataset holds.

Records are leaves of one hash tree per group, and the groups' roots are leaves
of a last tree, whose root stands for the whole dataset. A record's proof is
the digests beside its path to that root: whoever holds a record, its proof and
the root can tell whether the record is the one that was sealed.

Trees are cut into superblocks of ``FANOUT ** levels`` neighbouring nodes. Each
is first folded to its top node, and the tops are again nodes of a much smaller
tree. Then the leaves of each superblock meet the digests outside of it that
their paths need, and all that is left is done in one task: the local levels,
the proofs, and folding each leaf back to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

FANOUT = 8
#: Levels of a tree that a superblock spans: 4096 nodes meet in a task.
LEVELS = 4


def digest(*values: Column) -> Column:
    """SHA-256 over values with their lengths, so that no two records run into the same bytes; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(nodes: int, levels: int) -> int:
    """Levels above the nodes of a tree that a superblock folds."""
    height = 0
    while nodes > 1 and height < levels:
        nodes, height = -(-nodes // FANOUT), height + 1
    return height


def _levels(digests: list[str], height: int) -> list[list[str]]:
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """What stands left and right of a node in its run, for each level below the top, joined to one text a side."""
    sides = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        sides += ["".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])]
        at //= FANOUT
    return sides


def _top(span: int):
    """The top of a superblock, as a node of a smaller tree."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        top = _levels(block["digest"].tolist(), _height(first["nodes"], span))[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "nodes": [-(-first["nodes"] // FANOUT**span)], "digest": [top]})

    return run


def _paths(span: int):
    """The path of every node of a superblock, which goes on with that of its top."""

    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), _height(block["nodes"].iloc[0], span))
        rest = list(outer["path"].iloc[0])
        paths = [_beside(levels, i) + rest for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "top": outer["top"].iloc[0], "path": paths})

    return run


def _folded(span: int):
    """Proof of every leaf, and the root that its claimed digest leads to."""

    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), _height(block["nodes"].iloc[0], span))
        above = outer.iloc[0]
        rest, proofs, folded = list(above["path"]), [], []
        for i, node in enumerate(block["claimed"]):
            proof = _beside(levels, i) + rest
            proofs.append(_hash("".join(proof)))
            for left, right in zip(proof[::2], proof[1::2]):
                node = _hash(left + node + right)
            folded.append(node)
        return pd.DataFrame({"key": block["key"], "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"], "proof_sha256": proofs, "folded_root": folded})

    return run


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their ``place`` in their tree, from 0, and the number of ``nodes`` in it.

    A large tree spans many partitions. The range partitions are written once, so
    that places and counts agree also when a task runs again.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    runs = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = W.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return laid.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _by_block(nodes: DataFrame, span: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", 3 * span))  # FANOUT is 2 ** 3


def _tops(nodes: DataFrame, span: int) -> DataFrame:
    blocks = _by_block(nodes, span).select("tree", "block", "place", "nodes", "digest").groupBy("tree", "block")
    return stored(blocks.applyInPandas(_top(span), "tree string, place long, nodes long, digest string"), "tops")


def _climbed(nodes: DataFrame, span: int) -> DataFrame:
    """(``tree``, ``place``, ``top``, ``path``): each node's way to the top of its tree."""
    if (nodes.agg(F.max("nodes")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.col("digest").alias("top"), F.array().cast("array<string>").alias("path"))
    outer = _climbed(_tops(nodes, span), span).withColumnRenamed("place", "block").groupBy("tree", "block")
    inner = _by_block(nodes, span).select("tree", "block", "place", "nodes", "digest").groupBy("tree", "block")
    return stored(inner.cogroup(outer).applyInPandas(_paths(span), "tree string, place long, top string, path array<string>"), "paths")


def _outer(leaves: DataFrame, span: int) -> DataFrame:
    """For each superblock of leaves: its group's root, the whole root, and the path there."""
    blocks = _climbed(_tops(leaves, span), span)
    subroots = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    placed = stored(_placed(subroots, "name"), "subroots")
    above = placed.select("name", "place").join(_climbed(placed, span), "place").select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return blocks.join(above, "tree").select("tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))


def _leaves(records: DataFrame, key: Column, group: Column, leaf: Column, claimed: Column) -> DataFrame:
    # Null stands before all names, and the empty name is one of them.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    hashed = stored(records.select(key.alias("key"), tree.alias("tree"), leaf.alias("digest"), claimed.alias("claimed")), "digests")
    return _placed(hashed, "key", "digest")


def manifest(records: DataFrame, key: str, group: str, columns: list[str], levels: int = LEVELS) -> DataFrame:
    """One row per group: its name as ``tree`` (null for none), ``subroot``, and the ``root`` of all groups.

    Any change to a value of ``columns``, and any record lost, added or moved to
    another group, changes the root. The order of the rows does not matter.
    An empty table has no groups.
    """
    leaf = digest(*[F.col(f"`{c}`") for c in columns])
    found = _outer(_leaves(records, F.col(f"`{key}`"), F.col(f"`{group}`"), leaf, leaf), levels).where("block = 0")
    return found.select(F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("tree"), "subroot", "root")


def prove(records: DataFrame, key: str, group: str, leaf: Column, claimed: Column, levels: int = LEVELS) -> DataFrame:
    """One row per record: its proof, and where the digest leads that someone claims for it.

    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and
    ``folded_root``, the root computed from ``claimed`` and the proof; it equals
    ``root`` only if the claimed record is the sealed one. Leaves are ordered by
    key (null first), those of equal keys by digest. A null group is one of its
    own, before all others. Other columns are left out.
    """
    leaves = _leaves(records, F.col(f"`{key}`"), F.col(f"`{group}`"), leaf, claimed)
    # As text, since pandas would turn integers beside nulls to floats.
    inner = _by_block(leaves, levels).select("tree", "block", "place", "nodes", "digest", "claimed", F.col("key").cast("string").alias("key")).groupBy("tree", "block")
    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = inner.cogroup(_outer(leaves, levels).groupBy("tree", "block")).applyInPandas(_folded(levels), schema)
    return found.select(F.col("key").cast(records.schema[key].dataType).alias(key), *[c.split()[0] for c in schema.split(", ")[1:]])
