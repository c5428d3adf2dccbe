"""What the text operators share: the columns they read and the size of their groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def documents(docs: DataFrame, *more: Column) -> DataFrame:
    """Only the two columns the operators read, and `more`, whatever else the table holds; null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def buckets(spark: SparkSession) -> int:
    """Groups to spread packed rows over: as many as the session's shuffles have partitions."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
