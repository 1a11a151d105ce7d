"""Spark session settings and the shared scratch folder.

Jobs that write intermediate tables (the warehouse of a replayed month, stream checkpoints, cut
lineage of iterative jobs) put them under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times in UTC, adaptive execution with skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cardwatch", **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Applies the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Bytes of stored input for each part that a shuffle is dealt to at first.
INPUT_PER_PARTITION = 8 << 20


def deal_by_size(spark: SparkSession, paths: list[str], per_partition: int = INPUT_PER_PARTITION) -> None:
    """Lets shuffles begin with as many parts as the files under ``paths`` call for.

    With a fixed number, the rows that one task sorts grow with the input until they spill. Adaptive execution joins
    small parts again, so more of them cost little. The number is only ever raised, and kept for the session.
    """
    size = 0
    for path in paths:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        system = where.getFileSystem(spark._jsc.hadoopConfiguration())
        size += system.getContentSummary(where).getLength() if system.exists(where) else 0
    usual = int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if (wanted := -(-size // per_partition)) > usual:
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset on a cluster: jobs must not fall back to a machine-local folder there.
    A local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
        # A single-machine session: every task runs on this machine, so a local folder is shared.
        import tempfile

        root = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
        _LOCAL_ROOTS[id(spark.sparkContext)] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder, for one run."""
    return f"{checkpoint_root(spark)}/cardwatch-{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (needed by the pandas-based operators).

    On a cluster the package is normally installed on the executors or passed with
    ``--py-files``; when the shared checkpoint folder is a local path, a zip of the package is
    written there once per session and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:") :] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(id(sc))
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(local, f"cardwatch-package-{uuid.uuid4().hex[:8]}")
    os.makedirs(target_dir, exist_ok=False)
    target = os.path.join(target_dir, "cardwatch.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def materialize(spark: SparkSession, df, purpose: str):
    """Writes ``df`` to a fresh folder under the shared checkpoint folder and reads it back.

    Used for static inputs of long-running streams, so each micro-batch reads a stored table
    instead of recomputing it, and the lineage is cut.
    """
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
