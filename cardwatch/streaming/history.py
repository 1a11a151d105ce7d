"""Daily extracts applied to a dimension history as micro-batches.

The source is a folder where each day's extract lands as a Parquet file; each micro-batch merges
the rows it holds, whatever their dates, into a history kept in a
:class:`~cardwatch.plans.warehouse.Warehouse`. The warehouse records the number of the last micro-batch
applied, so a retried one (after a failure or restart) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import history as hist
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.feeds import Dimension, stage_feed, stage_snapshots

EVENTS = "events"
SNAPSHOTS = "snapshots"
HISTORY = "history"


class HistoryStream:
    def __init__(self, spark: SparkSession, root: str, dim: Dimension, source_keys: DataFrame):
        self.spark = spark
        self.root = root
        self.dim = dim
        self.source_keys = source_keys

    def _batch(self, feed: DataFrame, batch_id: int) -> None:
        wh = Warehouse(self.spark, self.root)
        wh.begin()
        meta = wh.meta()
        if batch_id <= meta.get("applied_batch", -1) or feed.isEmpty():
            return
        # A key is rebuilt from all its events and all snapshots whenever an event of it arrives, so the
        # order of arrival makes no difference; snapshots not seen before are checked against all keys.
        stored = wh.read(SNAPSHOTS, wh.pending)
        snaps = stage_snapshots(self.source_keys, self.dim)
        if stored is not None:
            snaps = snaps.join(stored.select("snapshot_date").distinct(), "snapshot_date", "left_anti")
        new_events = stage_feed(feed, self.dim)
        archive = wh.read(EVENTS, wh.pending)
        history = wh.read(HISTORY, wh.pending)
        wh.append(EVENTS, new_events, "batch_date")
        if stored is None or not snaps.isEmpty():
            wh.append(SNAPSHOTS, snaps, "snapshot_date")
        merged = hist.merge_batches(
            history, archive, new_events, wh.read(SNAPSHOTS, wh.pending), snaps, self.dim.key, self.dim.attributes
        )
        wh.replace(HISTORY, merged)
        meta["applied_batch"] = batch_id
        wh.publish()

    def run(self, source: str, schema, checkpoint: str, files_per_batch: int = 1) -> None:
        stream = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        q = (
            stream.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self) -> DataFrame:
        out = Warehouse(self.spark, self.root).read(HISTORY)
        if out is None:
            raise ValueError("no batch applied yet")
        return out
