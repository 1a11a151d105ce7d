"""One card that makes many transactions within every hour."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from cardwatch.operators import sequences as seq

START = datetime(2024, 3, 1)


def with_bucket(spark, rows):
    table = spark.createDataFrame(rows, "id int, card string, at timestamp_ntz, city string")
    return seq.with_lookback(table, "card", "at", 3600, 6 * 3600)


def test_bands_and_cities_equal_brute_force(spark):
    # Made-up transactions: many share a second, some have no city, and some hours are empty.
    dice = Random(5)
    times = [dice.choice([0, 1, 2, 9]) * 3600 + dice.choice([0, 1, 1800, 3599, dice.randrange(3600)]) for _ in range(400)]
    rows = [(i, dice.choice("ab"), START + timedelta(seconds=t), dice.choice([None, None, None, "A", "A", "B", "C"])) for i, t in enumerate(times)]
    rows += [(400 + i, f"c{i % 60}", START + timedelta(seconds=dice.randrange(86400)), dice.choice([None, "A", "B"])) for i in range(300)]
    b = with_bucket(spark, rows)
    b = seq.with_several(seq.with_values(b, "card", "city", 3600, "cities"), "card", "city", 3600, "several")
    found = {r.id: r for r in seq.band(b, "card", "at", 3600).where(seq.OWN).collect()}
    assert len(found) == len(rows)
    for i, card, at, _ in rows:
        near = [r for r in rows if r[1] == card and timedelta(0) <= at - r[2] <= timedelta(hours=1)]
        cities = sorted({r[3] for r in near} - {None})
        r = found[i]
        assert (r.cities, r.several, r.band_rows, r.band_first) == (cities, len(cities) > 1, len(near), min(x[2] for x in near))


def test_no_window_moves_its_start(spark):
    """Spark aggregates such a frame anew for every row, which takes the square of a busy card's rows."""
    b = with_bucket(spark, [(1, "a", START, "A")])
    b = seq.with_several(seq.with_values(b, "card", "city", 3600, "cities"), "card", "city", 3600, "several")
    plan = seq.band(b, "card", "at", 3600)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "RangeFrame, -" not in plan
