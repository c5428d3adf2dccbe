"""Ordered look-backs per key that stay parallel when one key is hot.

A window partitioned by a key alone sends all of that key's rows to one
task. These helpers cut each key's timeline into time buckets, work per
(key, bucket), and carry the single boundary value between buckets through
a per-bucket summary, which is one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.session import cut_lineage


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a timestamp for fixed buckets of `seconds`, in UTC."""
    return F.floor(F.unix_seconds(ts) / F.lit(int(seconds)))


def lag_by_bucket(df: DataFrame, key: str, bucket: str, order: Sequence[str],
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` holding column c of the previous row of the same key.

    Rows are ordered by `order` within each key; `bucket` must not decrease
    along that order. The first row of a key gets nulls.
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    packed = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*[F.col(c) for c in order])
    inner = (df.withColumn("_prev_row", F.lag(packed).over(w))
             .withColumn("_is_first", F.row_number().over(w) == 1))
    # The rows feed both the per-bucket summary and the final result.
    inner = cut_lineage(inner)
    last = inner.groupBy(key, bucket).agg(F.max_by(packed, order_key).alias("_last"))
    carry = last.select(
        key, bucket,
        F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_carry"))
    j = inner.join(carry, [key, bucket], "left")
    prev = F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_prev_row"))
    out = j.withColumn("_prev", prev)
    for c in cols:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    return out.drop("_prev_row", "_is_first", "_carry", "_prev")
