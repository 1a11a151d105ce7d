"""A warehouse of immutable Parquet table versions published by a small commit record.

Every write goes to a new directory ``<root>/<table>/v=<run>/``; nothing is updated or deleted in
place. A run ends by writing one commit record, ``<root>/_commits/seq=<n>/``, that names the
directories making up each table (by day where it is kept by day), what has been loaded of each input,
the watermarks and the last business date loaded. Readers use the newest complete
record, so a run that fails before its commit leaves the previous state in force. All I/O goes
through Spark, so the root may be any file system the cluster can reach.

Nightly runs leave many small files. :meth:`Warehouse.compact` writes each table anew into few, and
:meth:`Warehouse.drop_superseded` then deletes the versions that no longer count.
"""

from __future__ import annotations

import json
import uuid
from copy import deepcopy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.session import scratch_folder

VERSION_COL = "v"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict | None = None
        self.run_id = uuid.uuid4().hex[:12]
        self.pending: dict = {}
        self._made: set[str] = set()

    # -- commit records ------------------------------------------------------------------------

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def state(self) -> dict:
        """The newest published state (an empty warehouse when nothing is published yet)."""
        if self._state is None:
            try:
                rows = (
                    self.spark.read.text(self._commits())
                    .select(F.col("seq").cast("long").alias("seq"), "value")
                    .orderBy(F.col("seq").desc())
                    .limit(1)
                    .collect()
                )
            except Exception as err:  # no commit directory yet
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            self._state = json.loads(rows[0]["value"]) if rows else {"seq": 0, "tables": {}, "meta": {}}
        return self._state

    def begin(self) -> dict:
        """A working copy of the state that the run changes and finally publishes."""
        self.pending = deepcopy(self.state())
        return self.pending

    def following(self) -> Warehouse:
        """A run that builds on what this one has staged, and must be published after it."""
        run = Warehouse(self.spark, self.root)
        run.pending, run._made = deepcopy(self.pending), self._made
        return run

    def publish(self) -> None:
        """Writes the next commit record; the run's writes become visible all at once."""
        doc = deepcopy(self.pending)
        doc["seq"] = int(self.state()["seq"]) + 1
        text = json.dumps(doc, sort_keys=True)
        self.spark.range(1, numPartitions=1).select(F.lit(text).alias("value")).write.mode("errorifexists").text(
            f"{self._commits()}/seq={doc['seq']}"
        )
        self._state = doc

    # -- tables ---------------------------------------------------------------------------------

    def _new_dir(self, table: str) -> str:
        path = f"{self.root}/{table}/{VERSION_COL}={self.run_id}-{uuid.uuid4().hex[:6]}"
        self._made.add(path)
        return path

    def has(self, table: str) -> bool:
        """Whether ``table`` exists in the run's working state (or the published one outside a run)."""
        return table in (self.pending or self.state())["tables"]

    def read(self, table: str, state: dict | None = None) -> DataFrame | None:
        st = (state or self.state())["tables"].get(table)
        if st is None:
            return None
        schema = StructType.fromJson(json.loads(st["schema"]))
        if st.get("days") is not None:
            paths = [p for own in st["days"].values() for p in own]
        else:
            paths = list(st["paths"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        df = reader.parquet(*paths)
        return df.select(*[c for c in schema.fieldNames()])

    def _write(self, df: DataFrame, path: str, partition_col: str | None, sort_col: str | None = None) -> None:
        if partition_col:
            # A day may hold nearly all rows: it can go to many tasks. Dealing rows by range would compute them twice.
            dealt = df.hint("rebalance", F.col(partition_col))
            if sort_col:
                dealt = dealt.sortWithinPartitions(partition_col, sort_col)
            dealt.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)

    def replace(self, table: str, df: DataFrame) -> None:
        """Stages a new full version of ``table``."""
        path = self._new_dir(table)
        self._write(df, path, None)
        self.pending["tables"][table] = {"schema": df.schema.json(), "paths": [path]}

    def append(self, table: str, df: DataFrame, partition_col: str | None = None) -> None:
        """Stages rows appended to ``table``: new directories added to its list, or to those of their days."""
        path = self._new_dir(table)
        self._write(df, path, partition_col)
        entry = self.pending["tables"].setdefault(table, {"schema": df.schema.json()})
        if partition_col:
            for d in self._days_in(path, partition_col):
                entry.setdefault("days", {}).setdefault(d, []).append(f"{path}/{partition_col}={d}")
            entry.setdefault("days", {})
        else:
            entry.setdefault("paths", []).append(path)

    def _days_in(self, path: str, day_col: str) -> set[str]:
        """The days that a write by ``day_col`` left a folder for."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = where.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(where)
        names = (f.getPath().getName() for f in found)
        return {name.removeprefix(f"{day_col}=") for name in names if name.startswith(f"{day_col}=")}

    def replace_days(self, table: str, df: DataFrame, day_col: str, days: list[str] | None, sort_col: str | None = None) -> None:
        """Stages new rows for the given days of a day-partitioned table, replacing those days.

        A day with no new rows is dropped from the table; other days keep their directories. Without
        ``days`` the new rows replace the whole table.
        """
        path = self._new_dir(table)
        self._write(df, path, day_col, sort_col)
        entry = self.pending["tables"].setdefault(table, {"schema": df.schema.json(), "days": {}})
        present = self._days_in(path, day_col)
        if days is None:
            entry["days"], days = {}, sorted(present)
        for d in days:
            entry["days"][d] = [f"{path}/{day_col}={d}"] if d in present else []

    # -- upkeep ---------------------------------------------------------------------------------

    def compact(self) -> None:
        """Writes all tables anew into few files, by day where they are kept by day, and publishes them at once.

        Until then the versions before stay in force, so a run that fails leaves every table as it was.
        """
        self.begin()
        for table, entry in self.state()["tables"].items():
            rows = self.read(table)
            if "days" not in entry:
                self.replace(table, rows.hint("rebalance"))
            elif parts := [path for paths in entry["days"].values() for path in paths]:
                day_col = parts[0].rsplit("/", 1)[1].split("=")[0]
                self.replace_days(table, rows, day_col, None)
        self.publish()

    def drop_superseded(self) -> None:
        """Deletes the table versions that this object wrote and that the published state no longer names.

        Versions of other runs stay, since a reader of theirs may be at work; their retention is the storage's.
        """
        tables = self.state()["tables"].values()
        used = [p for t in tables for p in [*t.get("paths", []), *(x for own in (t.get("days") or {}).values() for x in own)]]
        for path in sorted(self._made):
            if not any(p == path or p.startswith(f"{path}/") for p in used):
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
                self._made.discard(path)

    def file_count(self, table: str) -> int:
        """Data files kept for ``table``, those of superseded versions included."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        return files.load(f"{self.root}/{table}").count()

    # -- run metadata ---------------------------------------------------------------------------

    def meta(self) -> dict:
        return self.pending.setdefault("meta", {})


def stored(spark: SparkSession, table: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Publishes ``df`` as the new version of ``table`` and returns the stored rows.

    ``root`` names the warehouse, by default a fresh one under the checkpoint folder. The version
    before stays in force until the new one is published.
    """
    wh = Warehouse(spark, root or scratch_folder(spark, "warehouse"))
    wh.begin()
    wh.replace(table, df)
    wh.publish()
    return wh.read(table)
