"""Spreads records over weighted shards by rendezvous hashing.

Every shard draws a number for every key, and the smallest one, divided by the
shard's weight, wins. A shard's draws depend on nothing but the key and the
shard's own number, so a new shard only takes records, a removed one only gives
its own away, and a changed weight moves no more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyledger.llm.columns import without
from skyledger.llm.storage import stored


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that holds a key; shard k has ``weights[k]`` parts of all records.

    A key counts by its text form, so that an id keeps its shard when its column
    changes type. Null is a key like any other. A shard of weight 0 holds nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shards need weights of at least 0, and one above it")
    name = F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit(""))
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            share = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(share) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """The records with ``shard``, and ``slot``, their place in it, gapless from 0.

    Slots follow the order in which records are read. All records stay, repeated
    ones and those without a key included; columns named ``shard`` or ``slot``
    are replaced. An empty table stays empty.
    """
    kept = without(records, ["shard", "slot"])
    # The records are kept in a field of their own, beside names that they may use too.
    placed = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("record"), shard_of(F.col(f"`{key}`"), weights).alias("shard"), F.monotonically_increasing_id().alias("at"))
    # Written first: places and counts must be of the same partitions, also when a task runs again.
    placed = stored(placed, "shards").withColumn("part", F.shiftright("at", 33))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = counts.select("shard", "part", F.coalesce(earlier, F.lit(0)).alias("start"))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("at")) - 1
    numbered = placed.withColumn("place", place).join(starts, ["shard", "part"])
    return numbered.select("record.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned records as Parquet with one folder per shard, large shards by several tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
