"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC session time, adaptive execution (runtime
# coalescing and skew handling), Arrow transfer for the pandas steps, and
# Arrow batches bounded in rows and in bytes, because frame rows can be
# megabytes each and a batch must fit a Python worker. RocksDB state commits
# write a changelog per micro-batch instead of a full snapshot.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    **STATE_STORE_CONF,
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "framewise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# A batch that Python receives from steps with very long rows holds at most this many bytes.
BATCH_BYTES = 8 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of the session's Python steps in bytes, for long texts and for pictures."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables and checkpoints below it. Only a session with a
    local master may name none: a fresh local folder then takes its place. On
    a cluster, each machine would see another folder, so this is an error.
    """
    import tempfile

    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
            root = tempfile.mkdtemp(prefix="framewise-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a job's output table."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:16]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that do not have it installed.

    Zips the package once per Spark context into a fresh temporary folder and
    adds it with addPyFile. On a cluster where the package is installed on
    every node this is not needed.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    marker = "_framewise_shipped"
    if getattr(sc, marker, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="framewise-pkg-")
    zpath = os.path.join(out_dir, "framewise.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    setattr(sc, marker, True)


def cut_lineage(df):
    """Write `df` once to the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds two branches of a plan (rows and
    their per-bucket summary), so the branches do not each recompute it, and
    a lost executor does not force recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
