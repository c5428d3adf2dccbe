"""A Parquet table kept as numbered snapshot folders, with merge by key.

`<table>/v=00000`, `<table>/v=00001`, ...: each merge writes the next
snapshot, so readers of an older snapshot are never disturbed, and nothing
is deleted. A merge that would change nothing writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table: str) -> list[int]:
    """Snapshot numbers present under `table`, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of `table`."""
    v = versions(spark, table)
    if not v:
        raise FileNotFoundError(f"no snapshot under {table}")
    return spark.read.parquet(f"{table}/v={v[-1]:05d}")


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Write `df` as the next snapshot of `table` and return it."""
    spark = df.sparkSession
    v = versions(spark, table)
    nxt = (v[-1] + 1) if v else 0
    path = f"{table}/v={nxt:05d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_by_key(target_table: str, updates: DataFrame, key: str,
                 delete_missing: bool = True) -> DataFrame:
    """Merge `updates` into the table by `key`: update matches, insert new keys,
    and (with `delete_missing`) drop keys the updates no longer hold.

    Returns the table after the merge. When nothing would change, no new
    snapshot is written, so a repeated merge is a no-op.
    """
    spark = updates.sparkSession
    cur = read_latest(spark, target_table)
    cols = [c for c in updates.columns if c != key]
    t = cur.select(key, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = updates.select(key, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}")) for c in cols], F.lit(True))
    deleted = F.col("_in_s").isNull() & F.lit(delete_missing)
    inserted = F.col("_in_t").isNull()
    updated = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull() & ~same
    changes = j.where(deleted | inserted | updated).limit(1).count()
    if changes == 0:
        return cur
    if delete_missing:
        merged = updates
    else:
        kept = cur.join(updates.select(key), key, "left_anti")
        merged = kept.unionByName(updates)
    return write_snapshot(merged.select(*cur.columns), target_table)
