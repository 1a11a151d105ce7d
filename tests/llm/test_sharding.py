"""Shards of made-up keys: weights, movement and places."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import jobs, sharding

TREE = {"a": {"x": {0: 1, 1: 2}, "y": {2: 1}}, "b": {"z": {3: 4, 4: 0}}}


def placed(spark, tree, n=20_000):
    key = F.col("id")
    return {r.id: tuple(r.at) for r in spark.range(n).select("id", sharding.chosen_shard(key, tree).alias("at")).collect()}


def test_shards_get_their_share_of_the_weight(spark):
    found = Counter(shard for *_, shard in placed(spark, TREE).values())
    assert 4 not in found
    for shard, weight in {0: 1, 1: 2, 2: 1, 3: 4}.items():
        assert found[shard] == pytest.approx(20_000 * weight / 8, rel=0.06)


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    before, after = placed(spark, TREE), placed(spark, TREE | {"a": {"x": {0: 1, 1: 3}, "y": {2: 1}}})
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(new[0] == "a" for _, new in moved)
    assert all(new[1] == "x" for old, new in moved if old[0] == "a")
    assert all(new[2] == 1 for old, new in moved if old[:2] == ("a", "x"))


def test_a_new_region_takes_rows_only_into_itself(spark):
    before, after = placed(spark, jobs.SHARDS), placed(spark, jobs.MORE_SHARDS)
    moved = [after[i][2] for i in before if before[i] != after[i]]
    assert set(moved) == {8} and len(moved) == pytest.approx(20_000 / 9, rel=0.06)


def test_slots_have_no_gaps_whatever_repeats(spark):
    rows = [(None, 0), *[(7, 0)] * 3000, *[(i, i % 3) for i in range(500)]]
    given = spark.createDataFrame(rows, "key long, shard int").repartition(5)
    found = sharding.with_slots(given).collect()
    assert sorted((str(r.key), r.shard) for r in found) == sorted((str(k), s) for k, s in rows)
    for shard in range(3):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.with_slots(given.limit(0)).count() == 0


def test_weights_must_make_sense():
    with pytest.raises(ValueError):
        sharding.chosen_shard(F.lit(1), {"a": {"x": {0: 0}}})


def test_every_document_has_one_shard(spark, sf_odd):
    found = jobs.sharded_documents(spark, sf_odd).toPandas()
    docs = spark.read.parquet(f"{sf_odd}/documents.parquet").toPandas()
    sizes = sorted((i, len((text or "").encode()) + 1) for i, text in zip(docs.doc_id, docs.text))
    assert sorted(zip(found.doc_id, found["size"])) == sizes
    assert found.groupby("doc_id").shard.nunique().max() == 1 and set(found.shard) == set(range(8))
    assert (found.grown_shard.eq(8) | found.grown_shard.eq(found.shard)).all()
