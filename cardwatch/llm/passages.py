"""Passages that repeat, exactly or nearly, in other documents.

Two passages that are alike have a run of equal words in common: changes cost so many shingles that between
them, or before the first, a long enough run is left. Each text is met at places that such a run fixes whatever
stands around it, so no two alike passages miss each other (see :func:`least_run`).

The least document of those that meet at a place leads the others, and each is compared with its leader only, so
work grows with the documents of a group and not with their pairs. What a document shares with others but not,
word for word, with its leader is then grouped by the words of whole passages. No exact repeat is lost by this,
however many documents meet; a near repeat is found if one of its leaders has the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import gather_runs
from cardwatch.llm.words import SPACED, find_words, flat_texts, mix, shingles, text_slices
from cardwatch.session import materialize

SHINGLE = 5
#: Documents that are compared with one copy of their leader, about.
FOLLOWERS = 1000
#: Shingles that may be missing in a row within a passage: two changed words at most leave them out.
_GAP = 2 * SHINGLE
#: Pairs of equal shingles that are counted at once.
_PAIRS = 4_000_000


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    return mix(a * np.uint64(3) + b)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of ``values[i:i + width]`` for every i with that many values from it on."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def least_run(width: int, similarity: float) -> int:
    """Shingles in a row that two passages of ``width`` shingles or more have in common if they are alike.

    Each change between equal runs costs either passage ``SHINGLE - 1`` shingles and one of them one more, and
    all that is missing is at most a part of what is shared.
    """
    spare = (1 - similarity) / similarity
    runs = [width]
    for changes in range(1, width):
        cost = changes * (2 * SHINGLE - 1)
        shared = max(cost / spare if spare else np.inf, (width + changes * (SHINGLE - 1)) / (1 + spare))
        runs.append(shared / (changes + 1))
    return max(int(np.ceil(min(runs) - 1e-9)), 1)


def common_places(hashes: np.ndarray, first: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """``(at, key)`` of chosen places, so that texts with ``run`` equal values in a row have a key in common there.

    ``hashes`` are those of several texts in a row, text ``i`` from ``first[i]`` on. A key stands for half of ``run``
    values from ``at`` on. The least key of all that lie in ``run`` values is chosen, whatever stands around them.
    """
    size = max(run // 2, 1)
    keys = _sliding(hashes, size, _joined) if len(hashes) >= size else hashes[:0]
    among = run - size + 1
    if len(keys) < among:
        return np.zeros(0, np.int64), keys[:0]
    least = _sliding(keys, among, np.minimum).copy()
    ends = np.repeat(first[1:], np.diff(first))
    least[np.arange(len(least)) + run > ends[: len(least)]] = 0  # would reach into the next text
    around = np.concatenate([np.zeros(among - 1, np.uint64), least, np.zeros(among - 1, np.uint64)])
    at = np.flatnonzero((_sliding(around, among, np.maximum) == keys) & (keys > 0))
    return at, keys[at]


def _places(texts: DataFrame, run: int) -> DataFrame:
    """``key, own, at`` of the places where a text meets all others that have ``run`` shingles in a row from it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            every, first = shingles(find_words(flat_texts(batch.column("text")), SPACED), SHINGLE)
            at, key = common_places(every, first, run)
            text = np.searchsorted(first, at, side="right") - 1
            own = batch.column("own").to_numpy()[text]
            columns = [pa.array(x) for x in (key.view(np.int64), own, (at - first[text]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "own", "at"])

    return texts.mapInArrow(find, "key long, own long, at int")


def _covered(low: np.ndarray, high: np.ndarray, end: int) -> np.ndarray:
    """All positions below ``end`` in any of the spans, in ascending order."""
    steps = np.bincount(low, minlength=end + 1)[: end + 1] - np.bincount(np.minimum(high + 1, end), minlength=end + 1)[: end + 1]
    return np.flatnonzero(np.cumsum(steps[:end]) > 0)


def _offsets(here: np.ndarray, at: np.ndarray, end: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """Offsets between a text and its source that ``least`` or more pairs of equal shingles have, most pairs first."""
    beyond = int(places.max())
    votes = np.zeros(int(here.max()) + beyond + 1, np.int64)
    sizes = end - at
    part = np.cumsum(sizes) // _PAIRS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(here)]
    for a, b in zip(cuts, cuts[1:]):
        pairs = np.repeat(here[a:b], sizes[a:b]) - places[gather_runs(at[a:b], sizes[a:b])]
        votes += np.bincount(pairs + beyond, minlength=len(votes))
    known = np.flatnonzero(votes >= least)
    return known[np.argsort(-votes[known], kind="stable")] - beyond


def matching_runs(
    positions: np.ndarray, hashes: np.ndarray, source_positions: np.ndarray, source_hashes: np.ndarray, width: int, similarity: float
) -> list[tuple[int, int]]:
    """First and last position of the runs of shingles that have a counterpart in the source.

    A run has ``width`` shingles or more, follows the source in order, and its set of shingles and that of
    its counterpart share ``similarity`` of their union or more. Where the source has a shingle more than
    once, each offset that enough shingles agree on is tried, and the place nearest to it is meant.
    """
    order = np.argsort(source_hashes, kind="stable")
    ordered, places = source_hashes[order], source_positions[order].astype(np.int64)
    at, end = (np.searchsorted(ordered, hashes, side=side) for side in ("left", "right"))
    found = np.flatnonzero(end > at)
    if len(found) == 0:
        return []
    here, at, end = positions[found].astype(np.int64), at[found], end[found]
    text = positions, hashes, source_positions, source_hashes
    if (end - at == 1).all():
        return _alike(here, places[at], np.ones(len(here), bool), *text, width, similarity)
    span = int(places.max()) + 1
    keys = np.searchsorted(ordered, ordered) * span + places
    runs, left = [], np.ones(len(here), bool)
    for offset in _offsets(here, at, end, places, width // 4):
        meant = here - offset
        after = np.searchsorted(keys, at * span + np.clip(meant, 0, span - 1))
        before, after = np.maximum(after - 1, at), np.minimum(after, end - 1)
        there = np.where(np.abs(places[before] - meant) < np.abs(places[after] - meant), places[before], places[after])
        for a, b in _alike(here, there, (there == meant) & left, *text, width, similarity):
            runs.append((a, b))
            left[np.searchsorted(here, a) : np.searchsorted(here, b, side="right")] = False
        if not left.any():
            break
    return sorted(set(runs))


def _alike(
    here: np.ndarray,
    there: np.ndarray,
    wanted: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    source_positions: np.ndarray,
    source_hashes: np.ndarray,
    width: int,
    similarity: float,
) -> list[tuple[int, int]]:
    """The runs of :func:`matching_runs` that hold a ``wanted`` shingle, when those at ``here`` are those at ``there`` in the source."""
    apart = (np.diff(here) > _GAP + 1) | (np.abs(np.diff(here - there)) > _GAP)
    cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(here)]])
    runs = []
    for a, b in zip(cuts, cuts[1:]):
        first, last = here[a], here[b - 1]
        if last - first + 1 < width or not wanted[a:b].any():
            continue
        own = np.unique(hashes[np.searchsorted(positions, first) : np.searchsorted(positions, last, side="right")])
        low, high = there[a:b].min(), there[a:b].max()
        other = source_hashes[np.searchsorted(source_positions, low) : np.searchsorted(source_positions, high, side="right")]
        both = len(np.intersect1d(own, other))
        if both >= similarity * (len(own) + len(np.unique(other)) - both):
            runs.append((int(first), int(last)))
        else:  # parts may be alike enough
            runs += _alike_parts(here[a:b], there[a:b], width, similarity)
    return runs


def _alike_parts(here: np.ndarray, there: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """The longest parts in which what is missing on both sides is little enough for what is shared."""
    breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1))
    begin, end = np.append(0, breaks + 1), np.append(breaks, len(here) - 1)
    missing = here[begin[1:]] - here[end[:-1]] - 1 + np.abs(there[begin[1:]] - there[end[:-1]] - 1)
    spare = (end - begin + 1) * (1 - similarity) / similarity
    before = np.append(0, np.cumsum(spare[:-1] - missing))
    # For each first run, the last one up to which the balance isn't negative.
    best = np.maximum.accumulate((before + spare)[::-1])[::-1]
    reached = np.searchsorted(-best, 1e-6 - before, side="right") - 1
    first, last = here[begin], here[end[reached]]
    further = np.append(True, last[1:] > np.maximum.accumulate(last)[:-1])
    return [(int(x), int(y)) for x, y in zip(first[further], last[further]) if y - x + 1 >= width]


def _passage_hashes(positions: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``width`` shingles stand in a row, and a hash of all of them."""
    if len(hashes) < width:
        return positions[:0], hashes[:0]
    whole = _sliding(hashes, width, _joined)
    complete = positions[width - 1 :] - positions[: len(whole)] == width - 1
    return positions[: len(whole)][complete], whole[complete]


class _Leader:
    """The shingles that a document shares with those it leads."""

    def __init__(self, key: tuple, positions: np.ndarray, hashes: np.ndarray, width: int):
        self.key, self.positions, self.hashes, self.width = key, positions, hashes, width
        self.known = np.unique(hashes)
        self.passages = np.unique(_passage_hashes(positions, hashes, width)[1])

    def compare(self, positions: np.ndarray, hashes: np.ndarray, similarity: float) -> tuple[list, np.ndarray, np.ndarray]:
        """First and last shingle of the passages that the leader has too; then place and hash of all it hasn't word for word."""
        at, whole = _passage_hashes(positions, hashes, self.width)
        exact = _among(whole, self.passages)
        begins = at[exact]
        cuts = np.flatnonzero(np.diff(begins) > 1) + 1
        runs = [(int(x[0]), int(x[-1]) + self.width - 1) for x in np.split(begins, cuts)] if len(begins) else []
        if not exact.all() and np.count_nonzero(_among(hashes, self.known)) >= self.width // 2:
            runs += matching_runs(positions, hashes, self.positions, self.hashes, self.width, similarity)
        return runs, at[~exact], whole[~exact]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``ordered``."""
    if len(ordered) == 0:
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``doc_id, first_word, n_words, source_id``: passages that a document with a lesser id has too.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Words are what white space
    parts, counted from 0, with A-Z in lower case. A passage has ``min_words`` or more, and its five-word
    shingles and those of its counterpart in ``source_id`` share ``similarity`` of their union. Passages of
    a document that overlap are joined into one; the source named is the least.

    Shorter texts and nulls have no passages. Rows that share an id count as one document. A row without an
    id is known by a hash of its text and is returned with a null.
    """
    spark = docs.sparkSession
    width = min_words - SHINGLE + 1
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("own"))
    run = least_run(width, similarity)
    met = materialize(spark, _places(texts.select("text", "own"), run), "places")
    leaders = met.groupBy("key").agg(F.min("own").alias("leader"), F.max("own").alias("last")).where("leader < last").drop("last")
    around = F.struct(F.greatest(F.col("at") - width, F.lit(0)).alias("low"), (F.col("at") + run + width).alias("high"))
    shared = met.join(leaders, "key").groupBy("own", "leader").agg(F.collect_list(around).alias("spans"))
    shared = materialize(spark, shared, "shared-places")

    tiles = shared.groupBy("leader").agg(F.ceil(F.count("*") / FOLLOWERS).alias("tiles"))
    every_tile = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    tile = F.when(F.col("own") == F.col("leader"), every_tile).otherwise(F.array(F.expr("pmod(xxhash64(own), tiles)")))
    place = F.struct("leader", tile.alias("tiles"), F.col("spans.low").alias("low"), F.col("spans.high").alias("high"))
    places = shared.join(tiles, "leader").groupBy("own").agg(F.collect_list(place).alias("places"))
    found = texts.select("text", "own").join(places, "own")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            every, first = shingles(find_words(flat_texts(batch.column("text")), SPACED), SHINGLE)
            rows = []
            for i, own_places in enumerate(batch.column("places")):
                own = every[first[i] : first[i + 1]]
                for p in own_places:
                    low, high = (p[side].values.to_numpy() for side in ("low", "high"))
                    at = _covered(low[low < len(own)], high[low < len(own)], len(own)).astype(np.int32)
                    rows.append((p["leader"].as_py(), p["tiles"].as_py(), batch.column("own")[i].as_py(), at.tobytes(), own[at].tobytes()))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["leader", "tiles", "own", "positions", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = None
        for batch in batches:
            passages, open_at, open_hashes, open_own = [], [], [], []
            keys = zip(*(batch.column(name).to_pylist() for name in ("leader", "tile", "own")))
            for (first, tile, own), p, h in zip(keys, batch.column("positions"), batch.column("hashes")):
                if own == first and leader and leader.key == (first, tile):
                    continue  # another row of the leader's id
                positions, hashes = np.frombuffer(p.as_buffer(), np.int32), np.frombuffer(h.as_buffer(), np.uint64)
                if own == first:  # ids ascend, so a leader comes before those it leads
                    leader = _Leader((first, tile), positions, hashes, width)
                    at, whole = positions[:0], hashes[:0]
                else:
                    runs, at, whole = leader.compare(positions, hashes, similarity)
                    passages += [(own, a, b, first) for a, b in runs]
                open_at.append(at)
                open_hashes.append(whole)
                open_own.append(np.full(len(at), own, np.int64))
            own, first, last, source = np.array(passages, np.int64).reshape(-1, 4).T
            at = np.concatenate(open_at).astype(np.int64)
            columns = [
                pa.array(np.concatenate([own, *open_own])),
                pa.array(np.concatenate([first, at])),
                pa.array(np.concatenate([last, at + width - 1])),
                pa.array(np.concatenate([source, np.zeros(len(at), np.int64)]), mask=np.arange(len(own) + len(at)) >= len(own)),
                pa.array(np.concatenate([np.zeros(len(own), np.int64), *(x.view(np.int64) for x in open_hashes)])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["own", "first", "last", "source", "passage"])

    covered = found.mapInArrow(cover, "leader long, tiles array<long>, own long, positions binary, hashes binary")
    dealt = covered.select("leader", F.explode("tiles").alias("tile"), "own", "positions", "hashes")
    sorted_tiles = dealt.repartition("leader", "tile").sortWithinPartitions("leader", "tile", "own")
    compared = sorted_tiles.mapInArrow(compare, "own long, first long, last long, source long, passage long")
    compared = materialize(spark, compared, "compared")

    # What a leader lacks may still be, word for word, in several of those it leads.
    unexplained = compared.where("source is null").drop("source")
    sources = unexplained.groupBy("passage").agg(F.min("own").alias("source"), F.max("own").alias("last_own")).where("source < last_own")
    exact = unexplained.join(sources.drop("last_own"), "passage").where("source < own")
    passages = compared.where("source is not null").drop("passage").unionByName(exact.drop("passage")).distinct()

    before = Window.partitionBy("own").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)) + SHINGLE
    numbered = passages.withColumn("new", F.when(F.col("first") < reached, 0).otherwise(1)).withColumn("n", F.sum("new").over(before))
    joined = numbered.groupBy("own", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("source").alias("source"))
    ids = texts.select("own", "doc_id").distinct()
    named = joined.join(ids, "own").join(ids.select(F.col("own").alias("source"), F.col("doc_id").alias("source_id")), "source", "left")
    return named.select("doc_id", F.col("first").alias("first_word"), (F.col("last") - F.col("first") + SHINGLE).alias("n_words"), "source_id")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the words of ``passages`` (``doc_id, first_word, n_words``) cut out of their text.

    White space after a passage goes with it. Rows, columns and all other texts stay as they are, rows
    without an id too.
    """
    cuts = passages.where("doc_id is not null").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))
    marked = docs.join(cuts, "doc_id", "left").select(*docs.columns, "_cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            for i, cuts in enumerate(batch.column("_cuts").to_pylist()):
                if cuts and texts[i]:
                    words = find_words(flat_texts(pa.array([texts[i]])), SPACED)
                    first, sizes = (np.array([c[name] for c in cuts], np.int64) for name in ("first_word", "n_words"))
                    gone = np.zeros(len(words.starts) + 1, bool)
                    places = gather_runs(first, sizes)
                    gone[places[places < len(words.starts)]] = True
                    raw = texts[i].encode()
                    edges = np.append(words.starts, len(raw))
                    kept = [raw[: edges[0]], *(raw[edges[j] : edges[j + 1]] for j in np.flatnonzero(~gone[:-1]))]
                    texts[i] = b"".join(kept).decode()
            at = batch.schema.get_field_index("text")
            columns = [pa.array(texts, batch.schema.field(at).type) if j == at else c for j, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return marked.mapInArrow(cut, docs.schema)
