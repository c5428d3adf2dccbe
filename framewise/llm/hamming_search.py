"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and each segment value leads to the codes
that hold it. For a query, segment values are looked up with 0, 1, 2, … bits
flipped. After radius r, every code within a distance of
``SEGMENTS * (r + 1) - 1`` has been met, because one of its segments differs in
at most r bits. A query is finished once its k-th verified distance lies
within that bound.

Equal codes are searched and found as one, so a frequent code costs no more
than a rare one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.tables import saved as table

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS


def sign_code(vector: Column) -> Column:
    """64-bit code of the signs of a vector's first 64 numbers; null for a null vector."""
    places = F.slice(vector, 1, BITS)
    return F.aggregate(places, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(
        F.when(x > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")))


def _segments(code: Column) -> Column:
    """Pairs of segment number and value."""
    return F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftright(code, s * WIDTH)
                              .bitwiseAND((1 << WIDTH) - 1).cast("int").alias("value")) for s in range(SEGMENTS)])


def _smallest_ids(rows: DataFrame, k: int) -> DataFrame:
    """Per code, its k smallest ids. A frequent code is first reduced in parts."""
    part = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["code", "part"], ["code"]):
        part = part.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).filter(F.col("n") <= k)
    return part.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def nearest(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k codes nearest to each query by Hamming distance, ties by smaller id.

    Both inputs have columns id and code (long). Returns query_id, id,
    distance and rank from 1. A row is never its own neighbour. Rows with a
    null id or code take no part; fewer than k rows come back only if there
    are no more. Repeated rows count once; other columns are not read.
    """
    codes = codes.select(F.col("id").cast("long"), F.col("code").cast("long")).dropna().distinct()
    wanted = table(queries.select(F.col("id").cast("long").alias("query_id"), F.col("code").cast("long").alias("query"))
                   .dropna().distinct(), "queries")
    # One more than k, because a query meets itself.
    groups = table(_smallest_ids(codes, k + 1), "distinct-codes")
    index = table(groups.select("code", F.size("ids").alias("n"), F.explode(_segments(F.col("code"))).alias("s"))
                  .select("code", "n", "s.segment", "s.value"), "segment-index")
    open_ = wanted.select("query").distinct()
    n_codes = groups.count()
    found = None
    done = []
    for radius in range(WIDTH + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)]
        probes = open_.select("query", F.explode(_segments(F.col("query"))).alias("s")) \
            .select("query", "s.segment", F.explode(F.transform(F.lit(flips), lambda m: F.col("s.value").bitwiseXOR(m)))
                    .alias("value"))
        # There are many more probes than their source lets Spark expect, so they must not be broadcast.
        met = probes.hint("merge").join(index, ["segment", "value"]).select(
            "query", "code", "n", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"))
        met = met if found is None else met.unionByName(found.join(open_, "query", "left_semi"))
        # The k + 1 nearest distinct codes hold the k + 1 nearest ids, but for ties in distance.
        nearer = Window.partitionBy("query").orderBy("distance")
        found = table(met.distinct().withColumn("place", F.rank().over(nearer)).filter(F.col("place") <= k + 1)
                      .drop("place"), "nearest-codes")
        bound = SEGMENTS * (radius + 1) - 1
        near = found.filter(F.col("distance") <= bound).groupBy("query").agg(
            F.sum("n").alias("ids"), F.count("*").alias("codes"))
        settled = near.filter((F.col("ids") > k) | (F.col("codes") >= n_codes)).select("query")
        done.append(found.join(settled, "query", "left_semi"))
        open_ = table(open_.join(settled, "query", "left_anti"), "open-queries")
        if open_.isEmpty():
            break
    else:
        done.append(found.join(open_, "query", "left_semi"))
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    first = Window.partitionBy("query_id").orderBy("distance", "id")
    return result.join(groups.select("code", "ids"), "code").select("query", "distance", F.explode("ids").alias("id")) \
        .join(wanted, "query").filter("id <> query_id").withColumn("rank", F.row_number().over(first)) \
        .filter(F.col("rank") <= k).select("query_id", "id", "distance", "rank")
