"""Prefixes that conversations share, and what a model saves by reading each only once.

Conversations are sorted by their turns and dealt in ranges, so those that begin alike stand together. A task
puts a range into a ternary search tree over the turns' places in the range's own dictionary, the median
first, which keeps the tree balanced, and adds up the nodes from the leaves to the root. Only the nodes on the
way to a range's first and last conversation can go on in another range. These are merged, neighbours first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize

#: A task's tree holds about so many turns, or one conversation.
BLOCK_TURNS = 200_000
#: The boundaries of so many tasks are merged at once.
FAN = 256

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SUMS = "n_convs long, n_children long, n_leaves long, saved_tokens long, words long"
_NODE = f"part long, block long, first boolean, last boolean, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, {_SUMS}"


def ternary_tree(sequences: list[list[int]]) -> tuple[list[int], list[int], list[int]]:
    """``(turn, parent, end)`` of the tree that holds the ``sequences``, which ascend and differ.

    Node 0 is the root; a parent has a lesser number than its children. ``end[i]`` is where sequence ``i`` ends.
    """
    turn, parent, below, lesser, greater = [-1], [-1], [-1], [-1], [-1]
    end = [0] * len(sequences)
    waiting = [(0, len(sequences))]
    while waiting:
        a, b = waiting.pop()
        if a == b:
            continue
        median = (a + b) // 2
        waiting += [(a, median), (median + 1, b)]
        node = 0
        for t in sequences[median]:
            links, at = below, node
            while (found := links[at]) >= 0 and turn[found] != t:
                links, at = (lesser if t < turn[found] else greater), found
            if found < 0:
                found = links[at] = len(turn)
                turn.append(t)
                parent.append(node)
                for side in (below, lesser, greater):
                    side.append(-1)
            node = found
        end[median] = node
    return turn, parent, end


def _add_up(parent: list[int], is_open: list[bool], words: list[int], sums: list[list[int]]) -> None:
    """Adds each closed node's children, leaves and savings to its parent's, from the leaves up.

    ``sums`` are the members, children, leaves and savings; members are there already.
    """
    members, children, leaves, saved = sums
    for node in range(len(parent) - 1, -1, -1):
        if is_open[node]:
            continue
        leaves[node] = leaves[node] if children[node] else 1
        saved[node] += (members[node] - 1) * words[node]
        if (up := parent[node]) >= 0:
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]


def _block_nodes(part: int, block: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of the conversations in ``rows``, which are sorted by their turns, then by id."""
    turns, ids = rows.column("turns"), rows.column("conv_id").to_pylist()
    coded = turns.flatten().dictionary_encode()
    digests = coded.dictionary.to_pylist()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes = rank[coded.indices.to_numpy()].tolist()
    digests = [digests[i] for i in order]
    counts = np.zeros(len(order), np.int64)
    counts[rank[coded.indices.to_numpy()]] = rows.column("words").flatten().to_numpy()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).to_numpy())]).tolist()

    sequences, members = [], []
    for i, a, b in zip(ids, first, first[1:]):
        if not sequences or codes[a:b] != sequences[-1]:
            sequences.append(codes[a:b])
            members.append([])
        members[-1].append(i)
    turn, parent, end = ternary_tree(sequences)

    size = len(turn)
    sums = n, children, leaves, saved = [[0] * size for _ in range(4)]
    least, ended = [None] * size, [None] * size
    for node, own in zip(end, members):
        n[node], least[node], ended[node] = len(own), own[0], ",".join(map(str, own))
    depth = [0] * size
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    for node in range(size - 1, 0, -1):
        up = parent[node]
        n[up] += n[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
    edges = [[False] * size, [False] * size]
    for edge, node in zip(edges, (end[0], end[-1])):
        while node >= 0:
            edge[node] = True
            node = parent[node]
    is_open = [a or b for a, b in zip(*edges)]
    words = [0, *(int(counts[t]) for t in turn[1:])]
    _add_up(parent, is_open, words, sums)

    key = [None] * size
    for node in range(size):
        if is_open[node]:
            key[node] = hashlib.md5(key[parent[node]] + digests[turn[node]]).digest() if node else b"root"
    above = [None, *(key[up] for up in parent[1:])]
    above_least = [None, *(None if is_open[up] else least[up] for up in parent[1:])]
    hashes = [None if is_open[i] else hashlib.sha256(x.encode()).hexdigest() if x else _NO_ENDS for i, x in enumerate(ended)]
    ends = [x if is_open[i] else None for i, x in enumerate(ended)]
    columns = [[part] * size, [block] * size, *edges, key, above, depth, least, above_least, *sums, words, hashes, ends]
    kinds = [pa.int64()] * 2 + [pa.bool_()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], _NAMES)


_NAMES = [x.split()[0] for x in _NODE.split(", ")] + ["ends_sha256", "ends"]


def _merger(whole: bool):
    return lambda key, table: _merged(table.drop_columns("group"), key[0].as_py(), whole)


def _merged(table: pa.Table, part: int, whole: bool) -> pa.Table:
    """One row for each node on the boundaries of neighbouring ranges; only the outermost stay open, none if ``whole``."""
    rows = sorted(table.to_pylist(), key=lambda r: (r["depth"], r["part"], r["block"]))
    places = [(r["part"], r["block"]) for r in rows]
    outer = min(places), max(places)
    nodes: dict[bytes, dict] = {}
    for r, place in zip(rows, places):
        r["first"], r["last"] = (not whole and r[edge] and place == end for edge, end in zip(("first", "last"), outer))
        node = nodes.setdefault(r["key"], r)
        if node is not r:
            node["conv_id"] = min(node["conv_id"], r["conv_id"])
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += r[name]
            for edge in ("first", "last"):
                node[edge] |= r[edge]
    found = list(nodes.values())
    number = {r["key"]: i for i, r in enumerate(found)}
    sums = [[r[name] for r in found] for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    _add_up([number.get(r["parent_key"], -1) for r in found], [r["first"] or r["last"] for r in found], [r["words"] for r in found], sums)
    for r, *values in zip(found, *sums):
        r.update(zip(("n_convs", "n_children", "n_leaves", "saved_tokens"), values), part=part, block=0)
    return pa.Table.from_pylist(found, table.schema)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, ends_sha256`` from ids in pieces, sorted by key and then as they follow each other."""
    key, sha = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                done += [(key, sha.hexdigest())] if sha else []
                key, sha = own, hashlib.sha256(ends.encode())
            else:
                sha.update(b"," + ends.encode())
        yield _key_hashes(done)
    if sha:
        yield _key_hashes([(key, sha.hexdigest())])


def _key_hashes(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS, fan: int = FAN) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` (the least that begins so) and ``depth`` (its turns) name a node; the root has depth 0.
    ``parent_conv_id`` names the node above, ``n_convs`` counts the conversations that begin so, ``n_children``
    the nodes right below, ``n_leaves`` those of its subtree that nothing follows. ``saved_tokens`` are the words
    of the subtree that needn't be read again, and ``ends_sha256`` is the hash of the ids, in order and
    comma-joined, of the conversations that end here.

    Turns go by number, nulls first, equal ones in the order of a hash. A null role or text is empty; a turn
    without a conversation is left out. ``conversations`` may name (``conv_id``) some that have no turn. Without
    conversations there are no nodes. Turns are compared by hashes of 128 bits; those of one conversation, not
    their texts, meet in one task.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    each = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("own"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(each.schema["own"].dataType).alias("own")))
    whole = each.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("own")).alias("own"))
    sorted_ = whole.select("conv_id", F.col("own.digest").alias("turns"), F.col("own.words").alias("words"))
    sorted_ = sorted_.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            group = np.cumsum(pc.list_value_length(batch.column("turns")).to_numpy(), dtype=np.int64) // block_turns
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield _block_nodes(part, block, batch.slice(a, b - a))
                block += 1

    nodes = materialize(spark, sorted_.mapInArrow(grow, f"{_NODE}, ends_sha256 string, ends string"), "trie-blocks")
    edge = nodes.where("key is not null")
    ends = edge.where("ends is not null").select("key", "part", "block", "ends").repartition("key").sortWithinPartitions("key", "part", "block")
    hashes = ends.select("key", "ends").mapInArrow(_hashed_ends, "key binary, ends_sha256 string")

    parts = (edge.agg(F.max("part")).first()[0] or 0) + 1
    rest, closed = edge.drop("ends", "ends_sha256"), None
    while True:
        parts = -(-parts // fan)
        neighbours = rest.withColumn("group", F.floor(F.col("part") / fan)).groupBy("group")
        merged = materialize(spark, neighbours.applyInArrow(_merger(parts == 1), _NODE), "trie-boundaries")
        done = merged.where("not first and not last")
        closed = done if closed is None else closed.unionByName(done)
        if parts == 1:
            break
        rest = merged.where("first or last")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    named = closed.select("key", F.col("conv_id").alias("least"))
    above = closed.drop("parent_conv_id").join(named.select(F.col("key").alias("parent_key"), F.col("least").alias("parent_conv_id")), "parent_key", "left")
    across = above.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    # A range has its own copy of each boundary node, so the children of a busy one are looked up range by range.
    copies = edge.select("part", "block", "key").join(named, "key").select("part", "block", F.col("key").alias("parent_key"), F.col("least").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(copies, ["part", "block", "parent_key"])
    return inner.where("parent_key is null").select(*result).unionByName(below.select(*result)).unionByName(across.select(*result))
