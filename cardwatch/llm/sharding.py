"""Shards for documents, chosen by descending a tree of regions, racks and shards.

At each level every child of the node draws a number from the document's key and its own path, scaled by
its weight, and the least one wins. A child's draw depends on nothing but itself, so a changed weight moves
documents only into or out of the subtrees that hold it: other regions, and other racks and shards that a
document doesn't leave, keep what they have. A shard added in a region of its own takes documents only into
itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize

#: Weight of each shard, by region, rack and number. A node weighs what its shards weigh together.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Each shard is numbered in so many parts at once, whatever its size.
_PARTS = 4096


def _children(weights: Mapping[str, float]) -> Column:
    kept = [F.struct(F.lit(path).alias("path"), F.lit(float(weight)).alias("weight")) for path, weight in weights.items() if weight > 0]
    return F.array(*kept)


def _drawn(children: Column, key: Column) -> Column:
    """Path of the child with the least exponential draw; each wins as often as its share of the weight."""

    def draw(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.ln(even) / child["weight"]).alias("draw"), child["path"].alias("path"))

    return F.array_min(F.transform(children, draw))["path"]


def chosen_shard(key: Column, topology: Topology) -> Column:
    """``region, rack, shard`` (a struct) of the document with this key.

    A shard without weight takes nothing. Equal keys share a shard, and so do all null keys: give these
    something else to be told apart by.
    """
    racks = {region: {f"{region}/{rack}": sum(shards.values()) for rack, shards in inner.items()} for region, inner in topology.items()}
    regions = {region: sum(inner.values()) for region, inner in racks.items()}
    shards = {f"{region}/{rack}": {f"{region}/{rack}/{n}": w for n, w in s.items()} for region, inner in topology.items() for rack, s in inner.items()}
    if any(w < 0 for inner in shards.values() for w in inner.values()) or not sum(regions.values()):
        raise ValueError("weights must not be negative, and one must be positive")

    def below(levels: Mapping[str, Mapping[str, float]]) -> Column:
        return F.create_map(*[x for path, weights in levels.items() if sum(weights.values()) for x in (F.lit(path), _children(weights))])

    region = _drawn(_children(regions), key)
    path = _drawn(below(shards)[_drawn(below(racks)[region], key)], key)
    parts = F.split(path, "/")
    return F.struct(parts[0].alias("region"), parts[1].alias("rack"), parts[2].cast("int").alias("shard"))


def with_slots(placed: DataFrame) -> DataFrame:
    """``placed``, which has a column ``shard``, with the place of each row in its shard: ``slot``, from 0, without gaps.

    Rows are stored first, so that a lost task numbers the same rows again. No task gets a whole shard,
    however many rows or repeated rows it has.
    """
    row = F.monotonically_increasing_id()
    dealt = materialize(placed.sparkSession, placed.withColumn("_row", row).withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(_PARTS))), "shards")
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    first = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return dealt.withColumn("_place", place).join(first, ["shard", "_part"]).select(*placed.columns, (F.col("_first") + F.col("_place")).alias("slot"))
