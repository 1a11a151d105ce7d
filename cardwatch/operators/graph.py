"""Connected components of large graphs.

Every round, each node joins the neighbour whose hash is the least among its neighbours and itself, and
the graph shrinks to what is left. A node and a neighbour are equally likely to have the smaller hash, so
a chain or tree loses a constant share of its nodes in each round and the number of rounds grows with the
logarithm of the longest chain. Each round is a few joins and sums on small tables, kept in the shared
checkpoint folder; no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; ``component`` is its least node.

    Direction, repeated edges, loops and edges with a null end make no difference.
    """
    spark = edges.sparkSession
    nodes = edges.where("a is not null and b is not null")
    left = materialize(spark, nodes.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = materialize(spark, nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root")), "labels")
    turn = 0
    while not left.isEmpty():
        # The order changes every other round only: a star needs two rounds of the same order.
        own, other = (F.struct(F.xxhash64(F.col(c), F.lit(turn // 2)).alias("h"), F.col(c).alias("n")) for c in "ab")
        pairs = left.select("a", "b").union(left.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min(other).alias("other"))
        joined = materialize(spark, least.select(F.col("a").alias("n"), F.least("other", own)["n"].alias("to")), "joined")
        a, b = (joined.select(F.col("n").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = left.join(a, "a").join(b, "b").where("to_a <> to_b")
        left = materialize(spark, moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        labels = labels.join(joined, labels["root"] == joined["n"], "left").select("node", F.coalesce("to", "root").alias("root"))
        labels = materialize(spark, labels, "labels")
        turn += 1
    names = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(names, "root").select("node", "component")


def linked_components(records: DataFrame, id_col: str, values_col: str) -> DataFrame:
    """``(id, component_id, component_size)`` of records linked by any shared value; the least id names a component.

    Each value links its records to the least of them, so a value shared by many makes no pairs.
    """
    ids = records.select(F.col(id_col).alias("id")).distinct()
    pairs = records.select(F.col(id_col).alias("id"), F.explode(values_col).alias("v")).where(F.col("v").isNotNull()).distinct()
    first = pairs.groupBy("v").agg(F.min("id").alias("a"))
    found = connected_components(pairs.join(first, "v").select("a", F.col("id").alias("b")))
    labels = ids.join(found, ids["id"] == found["node"], "left").select("id", F.coalesce("component", "id").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("id").alias(id_col), "component_id", "component_size")
