"""Shards by jump consistent hashing, in DataFrame expressions only.

A key's hash seeds a sequence of random jumps 0 = b0 < b1 < b2 < …; with n
shards, the key lies in the last shard of the sequence below n. One more
shard therefore only takes keys into itself, and no table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks that the rows of a shard are numbered in.
BLOCKS = 1024
LOW = (1 << 32) - 1
# The multiplier of the linear congruential generator that drives the jumps.
MULTIPLIER = 2862933555777941757


def _next(high: Column, low: Column) -> tuple[Column, Column]:
    """key * MULTIPLIER + 1 modulo 2**64, with the key in two halves of 32 bits.

    Each product stays below 2**63, so it never overflows in ANSI mode.
    """
    m_high, m_low = MULTIPLIER >> 32, MULTIPLIER & LOW

    def low_product(x: Column, m: int) -> Column:
        """The lower 32 bits of x * m, for x and m of 32 bits."""
        upper = F.shiftright(x, 16) * (m & 0xFFFF) + x.bitwiseAND(0xFFFF) * (m >> 16)
        return (x.bitwiseAND(0xFFFF) * (m & 0xFFFF) + F.shiftleft(upper.bitwiseAND(0xFFFF), 16)).bitwiseAND(LOW)

    a = low.bitwiseAND(0xFFFF) * m_low + 1
    b = F.shiftright(low, 16) * m_low
    total = a + F.shiftleft(b.bitwiseAND(0xFFFF), 16)
    carry = F.shiftright(total, 32) + F.shiftright(b, 16)
    return (carry + low_product(high, m_low) + low_product(low, m_high)).bitwiseAND(LOW), total.bitwiseAND(LOW)


def jumps(key: Column, shards: int) -> Column:
    """All shards below `shards` that a key visits, in order; its own shard is the last one.

    `key` is a long that is spread over all its 64 bits. The shard for any
    smaller number n of shards is the last entry below n.
    """
    def step(state: Column, _: Column) -> Column:
        high, low = _next(state["high"], state["low"])
        # The upper 31 bits of the new key make the next jump.
        jump = F.floor((state["at"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1).cast("double")))
        moved = F.struct(high.alias("high"), low.alias("low"), jump.cast("long").alias("at"),
                         F.when(jump < shards, F.array_append(state["seen"], jump.cast("long")))
                         .otherwise(state["seen"]).alias("seen"))
        return F.when(state["at"] < shards, moved).otherwise(state)

    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(LOW).alias("low"),
                     F.lit(0).cast("long").alias("at"), F.array(F.lit(0).cast("long")).alias("seen"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda state: state["seen"])


def sharded(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """`rows` with the columns shard, slot and grown_shard added.

    shard (from 0) depends only on the key and the number of shards;
    grown_shard is the shard with one shard more; slot numbers the rows of a
    shard from 0 without gaps. Equal keys share a shard, null keys too.
    `rows` must not hold columns of these names. Null values in other columns
    are kept as they are; an empty table gives an empty result.
    """
    plain = rows.columns
    path = jumps(F.xxhash64(F.col(key).cast("string")), shards + 1)
    # Blocks depend on all columns, so that one frequent key is numbered in many blocks.
    placed = rows.withColumn("_path", path).withColumn("_block", F.pmod(F.xxhash64(*plain), F.lit(BLOCKS))) \
        .withColumn("shard", F.element_at(F.filter("_path", lambda x: x < shards), -1).cast("int")) \
        .withColumn("grown_shard", F.element_at("_path", -1).cast("int")).drop("_path")
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and block, whatever the number of rows.
    offsets = F.broadcast(counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("shard", "_block").orderBy(*plain)
    return placed.withColumn("_place", F.row_number().over(within) - 1).join(offsets, ["shard", "_block"]) \
        .select(*plain, "shard", (F.col("_first") + F.col("_place")).cast("long").alias("slot"), "grown_shard")
