"""How many parts the session's shuffles are dealt to."""

from __future__ import annotations

from cardwatch.session import INITIAL_PARTITIONS, deal_by_size
from cardwatch.tables import Inputs


def test_shuffles_get_more_parts_with_more_input(spark, tmp_path):
    before = spark.conf.get(INITIAL_PARTITIONS, None)
    table = f"{tmp_path}/card_transactions.parquet"
    spark.range(20_000, numPartitions=2).write.parquet(table)
    usual = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        Inputs(spark, str(tmp_path))  # small, and its other tables are missing
        assert spark.conf.get(INITIAL_PARTITIONS, None) == before
        deal_by_size(spark, [table], per_partition=100)
        raised = int(spark.conf.get(INITIAL_PARTITIONS))
        assert raised > max(usual, 200)
        deal_by_size(spark, [table], per_partition=1000)
        assert int(spark.conf.get(INITIAL_PARTITIONS)) == raised
    finally:
        if before is None:
            spark.conf.unset(INITIAL_PARTITIONS)
        else:
            spark.conf.set(INITIAL_PARTITIONS, before)
