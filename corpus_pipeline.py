"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder), with the stored tables in `folder`, and
returns the documents that it keeps; the last one returns their token ids.
Between stages the documents are written to shared storage, so a stage can be
repeated without its predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import byte_bpe, decontamination, jaccard_join, repeated_text, toxicity
from framewise.llm.queries import vocabulary
from framewise.sources.tables import saved as table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the stored labels, does not reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.scored(docs, model, "_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return jaccard_join.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else are left out."""
    text = F.col("kept").cast("string")
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return repeated_text.repeated_text(docs, whole_characters=True, with_row=True) \
        .filter("n_bytes = 0 or length(kept) > 0") \
        .select(*[new.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number."""
    encoded = byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = table(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
