"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.sources.tables import saved


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each id over `links` (a, b): rows (id, root).

    Every id takes the smallest root among its neighbours, then the root of
    that root, until nothing changes; the number of passes grows with the
    logarithm of a component's diameter. Only ids that occur in links return.
    """
    both = saved(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), name)
    roots = saved(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("root")), name)
    while True:
        near = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")) \
            .agg(F.min("root").alias("near"))
        met = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("low"))
        jump = roots.select(F.col("id").alias("low"), F.col("root").alias("lower"))
        after = saved(met.join(jump, "low").select(
            "id", F.least("low", "lower").alias("root"),
            (F.least("low", "lower") < F.col("root")).alias("moved")), name)
        roots = after.select("id", "root")
        if after.filter("moved").isEmpty():
            return roots
