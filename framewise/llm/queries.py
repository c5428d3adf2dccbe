"""Queries over the stored text tables of a folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import (
    byte_bpe, decontamination, hamming_search, html_text, jaccard_join, jump_hash, lexical_search, merkle, quality,
    repeated_lines, repeated_text, token_files, toxicity,
)
from framewise.session import new_output_dir


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training to measure accuracy."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, _read(spark, folder, "labels"), ~held_out)
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    return repeated_text.repeated_text(_read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard_join.near_duplicates(_read(spark, folder, "documents"))


def byte_bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return byte_bpe.digests(byte_bpe.decode(byte_bpe.encode(_read(spark, folder, "documents"), ranks), ranks))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    path = new_output_dir(spark, "token-files")
    token_files.write(_read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 1, path)
    return token_files.checksums(token_files.read(spark, path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt over 24 shards by their id, and where they would lie with one shard more."""
    text = F.col("text").cast("binary")
    sized = _read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return jump_hash.sharded(sized, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the scores of both views it combines."""
    docs = _read(spark, folder, "documents")
    return quality.scored(docs, quality.train(docs, _read(spark, folder, "labels")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one, by the Hamming distance of their sign codes."""
    codes = _read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest(codes, codes.filter("id % 100 = 0"), 10)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), 20)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document also stand in later ones, and a digest of the others."""
    docs = _read(spark, folder, "documents")
    return repeated_lines.kept_lines(docs, repeated_lines.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked with the line breaks of every other document deleted."""
    text = F.col("text").cast("string")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))) \
        .otherwise(text)
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = _read(spark, folder, "documents").select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), merkle.row_digest(*before, text).alias("digest"),
        merkle.row_digest(*before, changed).alias("claimed"))
    return merkle.proofs(rows).withColumnRenamed("id", "doc_id")
