"""Exact Jaccard join of documents on their sets of word shingles.

Two sets of a high similarity share at least one of their first few shingles, in any order that all
documents follow. The order puts shingles that are rare in the corpus first, by a table of hashed counts,
so passages that many documents share hardly make candidates. Documents that share a first shingle and
whose sizes follow each other closely form a band; it is led by its smallest document, and all that share
a leader are compared in one tile.

At first only bitmaps meet in a tile. A set's bitmap has two to four bits for each shingle, and each bit
tells the parity of the shingles hashed to it, so the bits in which two bitmaps differ bound the overlap of
the sets from above. The sets that may have a partner meet again as sorted arrays, which are intersected
for pairs that other links don't connect yet. Links come out as a forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cardwatch.llm.counts import may_be_member, member_bits, summed_counts
from cardwatch.llm.words import SPACED, find_words, flat_texts, mix, shingles, text_slices
from cardwatch.operators.graph import connected_components
from cardwatch.session import materialize

COUNT_BITS = 18
#: A tile's block holds about so many documents and shingles at most; larger tiles are compared block by block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2000, 4_000_000


def _sets(column: pa.Array, k: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    every, first = shingles(find_words(flat_texts(column), SPACED), k)
    return [np.unique(every[a:b]) for a, b in zip(first, first[1:])]


def _set_id(own: np.ndarray) -> int:
    """A 64-bit id of a set; equal sets have equal ids."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0]) if len(own) else 0


def _measured(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, row_key, set_id, size, bitmap`` of each document, and a row for each task with its hashed shingle counts."""

    id_type = docs.schema["doc_id"].dataType
    empty = [pa.nulls(1, kind) for kind in (to_arrow_type(id_type), pa.int64(), pa.int64(), pa.int64(), pa.binary())]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        names = ["doc_id", "row_key", "set_id", "size", "bitmap", "counts"]
        for batch in text_slices(batches):
            sets = _sets(batch.column("text"), k)
            if len(every := np.concatenate(sets)):
                counts += np.bincount((every >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
            columns = [
                batch.column("doc_id"), batch.column("row_key"), pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([bitmap(s).tobytes() for s in sets]), pa.nulls(len(sets), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
        yield pa.RecordBatch.from_arrays([*empty, pa.array([counts.tobytes()], pa.binary())], names)

    return docs.mapInArrow(measure, f"doc_id {id_type.simpleString()}, row_key long, set_id long, size long, bitmap binary, counts binary")


def _first_shingles(docs: DataFrame, k: int, percent: int, counts: Broadcast) -> DataFrame:
    """``shingle, size, set_id``: the shingles of which two similar sets share at least one."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        for batch in text_slices(batches):
            found, sizes, ids, seen = [], [], [], set()
            for own in _sets(batch.column("text"), k):
                if len(own) == 0 or (number := _set_id(own)) in seen:
                    continue
                seen.add(number)
                n = len(own) * (100 - percent) // 100 + 1
                # An order by count, then by hash: the sort is stable and the set in ascending order.
                order = np.argsort(common[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")[:n]
                found.append(own[order])
                sizes.append(len(own))
                ids.append(number)
            if found:
                lengths = [len(x) for x in found]
                columns = (np.concatenate(found).view(np.int64), np.repeat(sizes, lengths), np.repeat(np.array(ids, np.int64), lengths))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "size", "set_id"])

    return docs.select("text").mapInArrow(first, "shingle long, size long, set_id long")


def _led(rows: DataFrame, percent: int) -> DataFrame:
    """``set_id, size, leader`` for the sets of each band, from rows sorted by shingle and size within tasks.

    The stream holds one row at a time back, so a shingle may have any number of rows.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (0, -1, 0, 0, True)  # shingle, size, set and leader of the row held back, and whether it was handed on
        for batch in filter(len, batches):
            shingle, size, own = (np.concatenate([[last[i]], batch.column(i).to_numpy()]) for i in range(3))
            joins = (shingle[1:] == shingle[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (size[:-1] > 0)
            joins = np.concatenate([[False], joins])
            band = np.maximum.accumulate(np.where(joins, 0, np.arange(len(own))))
            leader = np.where(band == 0, last[3], own[band])
            member = joins.copy()
            member[:-1] |= joins[1:]
            member[0] &= not last[4]
            last = (shingle[-1], size[-1], own[-1], leader[-1], bool(member[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(x[member]) for x in (own, size, leader)], ["set_id", "size", "leader"])

    return rows.mapInArrow(lead, "set_id long, size long, leader long")


def bitmap(own: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles that hash to each bit; two to four bits a shingle, 64 at least."""
    bits = max(64, 1 << (2 * len(own) - 1).bit_length()) if len(own) else 64
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def may_link(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in ascending order of size, the later ones that may be as similar as ``percent``."""
    words = np.array([len(x) for x in bitmaps])
    begins = {w: int(np.searchsorted(words, w)) for w in np.unique(words).tolist()}
    whole = {w: np.stack(bitmaps[a : int(np.searchsorted(words, w, side="right"))]) for w, a in begins.items()}
    half = {w: rows[:, : w // 2] ^ rows[:, w // 2 :] for w, rows in whole.items() if w > 1}  # the same, with half the bits
    for i, size in enumerate(sizes):
        end = int(np.searchsorted(sizes, 100 * size // percent, side="right"))
        w = int(words[i])
        own, found = bitmaps[i], []
        for rows, begin in ((whole[w], begins[w]), (half.get(2 * w), begins.get(2 * w))):
            if rows is not None and max(begin, i + 1) < end:
                first = max(begin, i + 1)
                differ = np.bitwise_count(rows[first - begin : end - begin] ^ own).sum(1, dtype=np.int64)
                total = sizes[first : first + len(differ)] + size
                found.append(first + np.flatnonzero((100 + percent) * ((total - differ) // 2) >= percent * total))
        yield i, np.concatenate(found) if found else np.zeros(0, np.int64)


def screened(sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int, side: np.ndarray) -> np.ndarray:
    """Which sets may have a partner; with two sides, one on the other side."""
    order = np.argsort(sizes, kind="stable")
    side, kept = side[order], np.zeros(len(sizes), bool)
    one_side = (side == side[0]).all()
    for i, others in may_link(sizes[order], [bitmaps[j] for j in order], percent):
        others = others if one_side else others[side[others] != side[i]]
        kept[order[others]] = True
        kept[order[i]] |= len(others) > 0
    return kept


def linked_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that link sets into the components of all links, without those that close a circle.

    With two sides, only sets of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    side = np.zeros(len(sets), int) if side is None else side[order]
    one_side = (side == side[:1]).all()
    label, links = np.arange(len(sets)), []
    for i, others in may_link(sizes[order], [bitmap(sets[j]) for j in order], percent):
        for j in others[(label[others] != label[i]) & (one_side | (side[others] != side[i]))]:
            if label[i] == label[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            both = int((b[at] == a).sum())
            if 100 * both >= percent * (len(a) + len(b) - both):
                links.append((int(order[i]), int(order[j])))
                label[label == label[j]] = label[i]
    return links


def _tiles(led: DataFrame) -> DataFrame:
    """``set_id, tile, side`` with a tile for each pair of blocks of a leader's sets."""
    members = led.groupBy("leader", "set_id").agg(F.max("size").alias("size"))
    blocks = members.groupBy("leader").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"), F.count("*").alias("n")
    )
    placed = members.join(blocks.where("n > 1"), "leader").withColumn("side", F.expr("pmod(xxhash64(set_id), blocks)"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.struct("leader", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    return paired.select("set_id", tile.alias("tile"), F.col("side").cast("int").alias("side"))


def jaccard_components(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, row_key, n_shingles, component_id, group_key``: groups of documents linked by similar shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are what white space parts, with
    A-Z in lower case. Two documents link when their sets of ``k``-word shingles share ``percent`` of their
    union or more; a text of fewer words has its whole sequence as one shingle. ``component_id`` is the
    least ``doc_id`` that links reach. A null text, or one without words, has an empty set and links with
    nothing. Each row of ``docs`` gives a row; rows with equal text are copies, whatever their ids, and a
    null ``doc_id`` names a component only if all its ids are null. ``row_key`` is a hash of id and text. ``group_key`` is
    never null and the same for all rows of a group; rows without words share it if their ids are equal too.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    measured = materialize(spark, _measured(texts, k), "shingle-sets")
    counts = spark.sparkContext.broadcast(summed_counts(measured.where("counts is not null").select("counts"), 1 << COUNT_BITS))
    rows = measured.where("counts is null").drop("counts")

    postings = _first_shingles(texts, k, percent, counts).repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")
    led = materialize(spark, _led(postings, percent).distinct(), "bands")

    # One document stands for all with its set.
    chosen = rows.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    chosen = materialize(spark, rows.join(chosen, ["set_id", "row_key"]).dropDuplicates(["set_id"]), "distinct-sets")

    def screen(table: pa.Table) -> pa.Table:
        bitmaps = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("bitmap")]
        kept = screened(table.column("size").to_numpy(), bitmaps, percent, table.column("side").to_numpy())
        return table.select(["set_id", "tile", "side"]).filter(pa.array(kept))

    signed = _tiles(led).join(chosen.select("set_id", "size", "bitmap"), "set_id").select("set_id", "tile", "side", "size", "bitmap")
    places = signed.groupBy("tile").applyInArrow(screen, signed.select("set_id", "tile", "side").schema)
    tiles = places.groupBy("set_id").agg(F.collect_list(F.struct("tile", "side")).alias("places"))

    # The texts of sets that may have a partner are read again; a bit table keeps most others out of the join.
    wanted = materialize(spark, tiles.join(chosen.select("set_id", "row_key"), "set_id"), "wanted")
    bits = spark.sparkContext.broadcast(member_bits(wanted.select("row_key")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(pa.array(may_be_member(batch.column("row_key").to_numpy(), bits.value)))
            sets = pa.array([s.tobytes() for s in _sets(batch.column("text"), k)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), sets], ["row_key", "shingles"])

    sets = texts.select("row_key", "text").mapInArrow(hashed, "row_key long, shingles binary").join(wanted, "row_key")

    def compare(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set_id").to_numpy(), return_index=True)
        table = table.take(first)
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        links = np.array(linked_pairs(own, percent, table.column("side").to_numpy()), int).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    placed = sets.select("set_id", "shingles", F.explode("places").alias("place")).select("set_id", "shingles", "place.*")
    links = materialize(spark, placed.groupBy("tile").applyInArrow(compare, "a long, b long"), "links")

    found = connected_components(links)
    grouped = rows.drop("bitmap").join(found, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
    names = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    named = grouped.join(names, "group", "left")
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    group_key = F.when(F.col("size") > 0, named["group"]).otherwise(F.col("row_key"))
    return named.select("doc_id", "row_key", F.col("size").alias("n_shingles"), component.alias("component_id"), group_key.alias("group_key"))
