"""Operators on small made-up rows, with nulls, repeated rows, empty tables and columns of clashing names."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardwatch.llm import attribution, decontamination, idfiles, jaccard, licenses, packing, passages, quality, toxicity, vectors
from cardwatch.llm.encoding import vocabulary_path
from cardwatch.session import scratch_folder

RNG = np.random.default_rng(11)
NAMES = [f"w{i}" for i in range(4000)]
SCHEMA = "doc_id long, text string, label string, tile int, counts long"


def prose(n):
    return " ".join(RNG.choice(NAMES, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, a shared passage, a very long text, an empty one, a null and repeated rows."""
    base, passage = prose(300), prose(80)
    changed = base.split()
    changed[150] = "other"
    long = prose(60_000)
    texts = [base, " ".join(changed), base.upper(), prose(40) + " " + passage + " " + prose(70), passage + " " + prose(90), long, "", None, "one two", "one two", "  \n\t ", "É à l'été, DON'T <|endoftext|> stop"]
    return [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, prose(20)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1, 2) for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text, k):
    own = words(text)
    return {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} or ({tuple(own)} if own else set())


def test_jaccard_components_equal_brute_force(docs, rows, none):
    sets = [runs(text, 5) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(rows[i][0]), len(sets[i]), str(least[group[i]] if sets[i] else rows[i][0])) for i in range(len(rows)))
    found = jaccard.jaccard_components(docs, k=5, percent=80).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    assert jaccard.jaccard_components(none).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    a, b, c = prose(60), prose(60), prose(60)
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, b + " more"), (3, c), (None, c), (4, ""), (4, ""), (5, None)]
    kept = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, not r.text) for r in kept) == [(0, False), (1, False), (3, False), (4, True), (5, True)]


def test_tiles_of_many_blocks_lose_no_link(docs, monkeypatch):
    whole = jaccard.jaccard_components(docs).select("doc_id", "component_id").collect()
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 1)
    assert sorted(map(str, jaccard.jaccard_components(docs).select("doc_id", "component_id").collect())) == sorted(map(str, whole))


def test_bitmaps_never_lose_a_pair():
    for _ in range(50):
        a = np.unique(RNG.integers(0, 1 << 63, int(RNG.integers(1, 400)), dtype=np.uint64))
        b = np.unique(np.concatenate([a[int(len(a) * 0.1) :], RNG.integers(0, 1 << 63, int(len(a) * 0.1), dtype=np.uint64)]))
        alike = 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        assert not alike or jaccard.screened(np.array([len(a), len(b)]), [jaccard.bitmap(a), jaccard.bitmap(b)], 80, np.zeros(2)).all()
        assert bool(jaccard.linked_pairs([a, b], 80)) == alike


def test_passages_are_found_and_cut(docs, rows, none):
    found = {(r.doc_id, r.source_id): r for r in passages.repeated_passages(docs).collect()}
    assert {(1, 0), (2, 0), (4, 3)} <= set(found)
    assert not {d for d, _ in found} & {0, 3, 5, 6, 7, 8, 9, None}
    r = found[4, 3]
    assert r.first_word == 0 and r.n_words == 80
    left = {x.doc_id: x.text for x in passages.without_passages(docs, passages.repeated_passages(docs)).collect()}
    assert left[4] == rows[4][1].split(" ", 80)[80] and left[5] == rows[5][1] and left[7] is None
    assert passages.repeated_passages(none).count() == 0


def test_passages_that_the_first_document_of_a_phrase_lacks(spark, monkeypatch):
    monkeypatch.setattr(passages, "FOLLOWERS", 1)
    rows = []
    for k in range(20):
        shared = prose(52)
        rows += [(k, prose(30) + " " + " ".join(shared.split()[:44]) + " " + prose(30))]
        rows += [(n + k, prose(30) + " " + shared + " " + prose(30)) for n in (100, 200, 300)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.source_id) for r in found) == [(n + k, 30, 52, 100 + k) for n in (200, 300) for k in range(20)]


def test_passages_with_edited_versions_before_them(spark):
    rows = []
    for k in range(20):
        shared = prose(50).split()
        versions = [shared[:25] + prose(25).split(), prose(25).split() + shared[25:], shared, shared]
        rows += [(100 * n + k, " ".join([prose(30), *version, prose(30)])) for n, version in enumerate(versions)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.source_id) for r in found) == [(300 + k, 30, 50, 200 + k) for k in range(20)]


def test_every_passage_with_a_changed_word_meets_its_source(spark):
    rows = []
    for k in range(300):
        shared = prose(50).split()
        changed = shared[:24] + ["changed"] + shared[25:]
        rows += [(n + k, " ".join([prose(200), *version, prose(200)])) for n, version in ((0, shared), (1000, changed))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.source_id) for r in found) == [(1000 + k, 200, 50, k) for k in range(300)]


def test_alike_part_between_changed_ones():
    source = np.arange(300, dtype=np.uint64)
    text = source.copy()
    for at in (20, 40, 100, 120, 140):  # a changed word takes five shingles
        text[at : at + 5] += np.uint64(1000)
    assert passages.matching_runs(np.arange(150), text[:150], np.arange(300), source, 46, 0.8) == [(0, 99), (25, 119), (45, 139)]


def test_passage_that_its_source_holds_twice():
    p, q, r = (np.arange(n, n + 60, dtype=np.uint64) for n in (0, 100, 200))
    between = [np.arange(n, n + 30, dtype=np.uint64) for n in (1000, 2000, 3000)]
    source, text = np.concatenate([p, between[0], p, r[:20], between[1], q]), np.concatenate([q, between[2], p, r[:20]])
    runs = passages.matching_runs(np.arange(len(text)), text, np.arange(len(source)), source, 46, 0.8)
    assert (0, 59) in runs and (90, 169) in runs
    line = np.zeros(3000, np.uint64)
    assert passages.matching_runs(np.arange(3000), line, np.arange(3000), line, 46, 0.8) == [(0, 2999)]


def test_contained_items_equal_brute_force(spark, docs, rows, none):
    texts = dict(rows)
    inside = " ".join(texts[5].split()[30_000:30_040])
    items = [(1, inside.upper()), (2, prose(30)), (3, None), (4, "too short"), (5, " ".join(texts[0].split()[:30]) + ", " + prose(3)), (1, inside.upper())]
    table = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()}

    def clean(text):
        return runs(" ".join(re.findall(r"[^\W_]+", (text or "").lower())), 5)

    expected = {(d, i) for d, text in rows for i, item in items if len(words(item)) >= 5 and len(clean(item) & clean(text)) >= 0.8 * len(clean(item))}
    assert found == expected and {(5, 1), (0, 5)} <= found
    assert decontamination.contained_items(none, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    base = RNG.normal(size=(40, 16))
    close = base[:20] + RNG.normal(size=(20, 16)) * RNG.choice([0.05, 0.15, 0.25], (20, 1))
    every = [*base.tolist(), *close.tolist(), base[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, x, i % 20 % 3 if i != 5 else None) for i, x in enumerate(every)]

    def usable(x, label):
        return label is not None and x and None not in x and np.isfinite(x).all() and any(x)

    links = {i: set() for i, *_ in rows}
    for i, x, a in rows:
        for j, y, b in rows:
            if i != j and a == b and usable(x, a) and usable(y, b) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[i].add(j)
    component = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    found = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {(i, len(links[i]), component[i], component[i] == i) for i in links}


def test_packing_keeps_every_id_within_all_limits(docs, rows, none):
    limits = packing.Limits(tokens=128, segments=5, loss_tokens=100)
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), limits).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(dict(rows)[doc_id] or "", add_special_tokens=False).ids + [1]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()
    by = pieces.groupby("sequence_id")
    assert by.length.sum().max() <= 128 and by.loss_tokens.sum().max() <= 100 and by.doc_id.count().max() <= 5
    assert packing.pack_documents(none).count() == 0


def test_prompts_bear_no_loss_and_whole_examples_stay_whole(spark):
    table = spark.createDataFrame([(i, prose(12), prose(30)) for i in range(30)], "doc_id int, text string, question string")
    pieces = packing.pack_documents(table, packing.Limits(512, 8, 256), prompt="question", cut=False).toPandas()
    assert len(pieces) == 30 and (pieces.length == pieces.doc_tokens).all() and (pieces.loss_tokens < pieces.length).all()


def sequences(pieces):
    """Tokens, segments and loss-bearing tokens of each sequence."""
    return [tuple(r) for r in pieces.groupBy("sequence_id").agg(F.sum("length"), F.count("*"), F.sum("loss_tokens")).drop("sequence_id").collect()]


def test_short_texts_need_no_padding(spark):
    short = spark.createDataFrame([(i, prose(1 + i % 4)) for i in range(6000)], "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(short, packing.Limits(2048, 64, 2048)).cache()
    assert all(n & (n - 1) == 0 and k <= 64 for n, k, _ in sequences(pieces))
    assert pieces.groupBy("doc_id").agg((F.sum("length") == F.first("doc_tokens")).alias("whole")).where("whole").count() == 6000


def test_each_limit_is_reached_and_kept(spark):
    rows = [(i, prose(1 + i % 5 * 12), prose(i % 3 * 25)) for i in range(900)]
    asked = spark.createDataFrame(rows, "doc_id long, text string, question string").coalesce(1)
    found = sequences(packing.pack_documents(asked, packing.Limits(512, 8, 200), prompt="question"))
    assert [max(x) for x in zip(*found)] == [512, 8, 200]


def test_token_files_round_trip(spark, docs, rows, none):
    path = scratch_folder(spark, "test-ids")
    idfiles.write_token_files(docs, path)
    found = idfiles.read_token_files(spark, path).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = sorted(zlib.crc32(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for _, text in rows)
    assert sorted(zlib.crc32(ids) for ids in found.ids) == expected
    assert found.doc_id.isna().tolist() == sorted(found.doc_id.isna(), reverse=True) and found.doc_id.dropna().is_monotonic_increasing
    assert found.start.tolist() == [0, *found.n_tokens.cumsum().tolist()[:-1]]
    empty = scratch_folder(spark, "test-ids")
    idfiles.write_token_files(none, empty)
    assert idfiles.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_word_aligned_coding_of_any_value(n):
    values = RNG.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) >> RNG.integers(0, 64, n).astype(np.uint64)
    code, _, high = idfiles.encode_ids(values)
    assert (idfiles.decode_ids(code, high) == values).all()


def test_section_tokens_add_up(docs, none):
    encoding, _ = attribution.byte_encoding(attribution.vocabulary_path())
    texts = docs.where("doc_id in (3, 7, 11)").dropDuplicates(["doc_id"]).withColumn("text", F.concat("text", F.lit("\n\n\nend\n")))
    found = attribution.section_tokens(texts).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end_char").alias("end")).collect()
    own = {r.doc_id: r.text or "" for r in texts.collect()}
    assert {r.doc_id: (r.n, r.end) for r in found} == {i: (len(encoding.encode_ordinary(x)), len(x)) for i, x in own.items()}
    fields = attribution.section_tokens(docs, fields=["label", "text"])
    assert fields.count() == 2 * docs.count() and attribution.section_tokens(none).count() == 0


def test_a_crossing_token_goes_by_the_rule():
    starts, ends, bounds = np.array([0, 2, 7]), np.array([2, 7, 9]), np.array([0, 3, 6, 9])
    assert [attribution.allot(starts, ends, bounds, rule).tolist() for rule in attribution.RULES] == [[0, 1, 2], [0, 0, 2], [0, 2, 2]]


def test_license_places(spark, none):
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files"
    table = spark.createDataFrame(
        [(1, "All rights reserved. CC-BY cc by"), (2, notice), (3, None), (4, "general public licence"), (1, "All rights reserved. CC-BY cc by")], "doc_id int, text string"
    )
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.license_summary(licenses.license_spans(table)).collect()}
    assert found == {
        1: (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved"), 2: (20, 0, None, None, "", "mit"),
        3: (0, 0, None, None, "", ""), 4: (3, 0, None, None, "", ""),
    }
    assert licenses.license_spans(none).count() == 0


def test_license_names_and_versions(spark):
    notices = {
        "Licensed under the MIT License.": "mit",
        "licensed under the GNU General Public License version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "under the GNU Lesser General Public License version 3": "gpl,lgpl",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
        "shared under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "a general text without any": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_summary(licenses.license_spans(docs)).collect()}
    assert found == dict(enumerate(notices.values()))


def test_severity_on_held_out_texts(spark, none):
    """Made-up insults mark the toxic texts."""
    texts = [(i, prose(60) + (" grobble snark" * (1 + i % 3) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id int, text string, severity int")
    model = toxicity.fit_severity(table, table.where("doc_id < 200"))
    scored = toxicity.score_severity(table, model).where("doc_id >= 200").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in scored)
    mean = [np.mean([r.expected_severity for r in scored if r.toxic and r.doc_id % 3 == k]) for k in range(3)]
    assert mean == sorted(mean)
    assert toxicity.score_severity(none, toxicity.fit_severity(none, table)).count() == 0


def test_resampling_keeps_good_texts(spark, none):
    """Made-up junk: rows of marks between words."""
    texts = [(i, prose(80) if i % 4 else prose(80).replace(" ", " || "), int(i % 4 > 0)) for i in range(400)] + [(None, None, 1), (400, "", 1)]
    table = spark.createDataFrame(texts, "doc_id int, text string, quality int")
    drawn = quality.resample(table, table.where("doc_id < 200"))
    assert drawn.columns == [*table.columns, "log_weight"]
    assert {r.doc_id for r in drawn.collect()} == {i for i in range(400) if i % 4}
    assert quality.resample(table, table.where("doc_id < 200"), k=50).count() == 50
    assert quality.resample(none, table).count() == 0


@pytest.mark.parametrize("rule", attribution.RULES)
def test_tokens_of_characters_that_take_several(spark, rule):
    """Made-up texts that end in, begin with and break lines at rare characters, against a plain loop."""
    texts = ["end 🦔", "🦔", "a\n🦔\n𒀀𒀁\nb 𒀀", "𒀀\n\n🦔🦔", "plain\ntext", "\n🦔"]
    encoding, _ = attribution.byte_encoding(attribution.vocabulary_path())
    expected = []
    for i, text in enumerate(texts):
        lines = text.splitlines(keepends=True)
        edges = [sum(map(len, lines[:n])) for n in range(len(lines) + 1)]
        counts, data = [0] * len(lines), b""
        for token in encoding.encode_ordinary(text):
            start = len(data.decode(errors="ignore")) + (data != data.decode(errors="ignore").encode())
            data += encoding.decode_single_token_bytes(token)
            end = len(data.decode(errors="ignore")) + (data != data.decode(errors="ignore").encode())
            inside = [max(0, min(end, b) - max(start, a)) for a, b in zip(edges, edges[1:])]
            touched = [n for n, size in enumerate(inside) if size]
            held = next((n for n in range(len(lines)) if edges[n] <= start < edges[n + 1]), len(lines) - 1)
            counts[held if not touched else {"start": touched[0], "end": touched[-1], "majority": inside.index(max(inside))}[rule]] += 1
        expected += [(i, n, count) for n, count in enumerate(counts)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = attribution.section_tokens(table, rule=rule).select("doc_id", "section", "n_tokens").collect()
    assert sorted(map(tuple, found)) == expected
