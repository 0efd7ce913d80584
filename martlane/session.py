"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "martlane",
    advisory_partition_bytes: str = "128m",
    max_partition_bytes: str = "128m",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time (file months and lateness are defined in UTC), ANSI mode
    (integer casts and sums raise on overflow), adaptive execution for
    runtime coalescing and skew splitting, and no web UI.

    On a cluster, set ``shuffle_partitions`` to a few times the executor
    cores (adaptive execution coalesces small partitions down to
    ``advisory_partition_bytes`` and splits skewed ones), and keep
    ``max_partition_bytes`` so that one scan task fits in executor memory.
    Streaming state lives in RocksDB (off-heap, spilled to local disk and
    checkpointed as changelogs), so per-episode state does not press on
    executor heaps.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` (a shared folder) for a
    new session; it is a core setting that cannot change once the session
    runs.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, since executors on other hosts must see the files.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can read"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, work_dir: str | None = None) -> str:
    """Zip this package and add it to the session so Python workers import it.

    Steps that run Python on executors (workbook and CSV decoding, live
    fetching, folded matching) import ``martlane`` there. On a cluster where
    the package is not installed on every host, call this once after
    building the session. Returns the zip path.
    """
    import os
    import tempfile
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(work_dir or tempfile.mkdtemp(prefix="martlane-pkg-"), "martlane.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(out)
    return out


_SHIPPED: set[str] = set()


def ship_once(spark: SparkSession) -> None:
    """:func:`ship_package`, once per application. Steps that run Python on
    executors call it, so workers can import the package from any folder."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        ship_package(spark)
        _SHIPPED.add(app)
