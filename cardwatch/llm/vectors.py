"""Near-duplicate embeddings by quantised tile products.

Vectors of one label are compared with each other, a tile of two blocks at a time. A tile first
multiplies 8-bit roundings of the unit vectors, which gives exact integers. Each vector knows the length
of its own rounding error, and the two errors bound how far a product can be off, so only pairs that may
reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components
from cardwatch.session import materialize

#: Vectors in a block; a tile compares two blocks.
BLOCK = 2000
_STRIPE = 256
#: Covers the rounding of the bound itself.
_SLACK = 1e-6


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rounded, scale, error)`` of unit vectors: ``error`` is the length of ``unit - scale * rounded``."""
    scale = np.abs(units).max(1, initial=1e-300) / 127
    rounded = np.rint(units / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(units - rounded * scale[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``a`` and ``b`` (in double precision) whose cosine is ``threshold`` or more."""
    lengths = [np.linalg.norm(x, axis=1) for x in (a, b)]
    (qa, sa, ea), (qb, sb, eb) = (quantise(x / n[:, None]) for x, n in zip((a, b), lengths))
    exact = np.float32 if a.shape[1] * 127**2 < 1 << 24 else np.float64  # products of bytes sum up without rounding
    right = qb.astype(exact).T
    rows, columns = [], []
    for i in range(0, len(a), _STRIPE):
        own = slice(i, i + _STRIPE)
        product = (qa[own].astype(exact) @ right) * sa[own, None] * sb
        r, c = np.nonzero(product + ea[own, None] + (1 + ea[own, None]) * eb + _SLACK >= threshold)
        for j in range(0, len(r), 1 << 16):
            x, y = r[j : j + (1 << 16)] + i, c[j : j + (1 << 16)]
            cosine = np.einsum("ij,ij->i", a[x], b[y]) / (lengths[0][x] * lengths[1][y])
            rows.append(x[cosine >= threshold])
            columns.append(y[cosine >= threshold])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def _least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` numbers the least one that the links reach."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, by: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``by``).

    Two vectors link when ``by`` is equal and not null and their cosine is ``threshold`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the least id that links
    reach and ``kept`` tells whether it is the vector's own. A vector links with nothing if it is null,
    empty or zero or has a null or non-finite component, and vectors of different lengths don't link.

    Equal vectors are compared once and counted as often as they occur, rows with equal ids too.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(by).isNotNull() & F.col("embedding").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    # Two hashes name a vector within its label.
    key = F.when(usable, F.struct(F.xxhash64(by, "embedding").alias("h"), F.xxhash64("embedding", by, F.lit(1)).alias("g")))
    rows = vectors.select("vec_id", F.col(by).alias("label"), values.alias("embedding"), key.alias("key"))

    copies = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    chosen = rows.where("key is not null").join(copies.select("key", "first"), "key").where("vec_id = first").dropDuplicates(["key"])
    units = materialize(spark, chosen.join(copies.select("key", "copies"), "key").select("key", "first", "copies", "label", "embedding"), "vectors")

    group = F.struct("label", F.size("embedding").alias("size")).alias("group")
    blocks = units.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = units.select("first", "copies", "embedding", group).join(blocks, "group").withColumn("side", F.expr("pmod(xxhash64(first), blocks)"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.struct("group", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    tiles = paired.select(tile.alias("tile"), "side", "first", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        first, copies, side = (table.column(c).to_numpy() for c in ("first", "copies", "side"))
        own = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(first), -1)
        one = np.flatnonzero(side == side.min())
        two = np.flatnonzero(side != side.min()) if side.min() != side.max() else one
        a, b = similar_pairs(own[one], own[two], threshold)
        a, b = one[a], two[b]
        apart = a != b
        a, b = a[apart], b[apart]
        counts = np.bincount(a, copies[b], len(first))
        if two is not one:
            counts += np.bincount(b, copies[a], len(first))
        linked = np.flatnonzero(counts)
        reached = _least_reached(len(first), a, b)
        return pa.table({"first": first[linked], "links": counts[linked].astype(np.int64), "to": first[reached[linked]]})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = materialize(spark, tiles.groupBy("tile").applyInArrow(compare, f"first {kind}, links long, to {kind}"), "links")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("first").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "first")
    known = copies.join(links, "first", "left").join(parts, "first", "left")
    of = known.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("c"))
    component = F.coalesce("c", "vec_id")
    return rows.select("vec_id", "key").join(of, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
