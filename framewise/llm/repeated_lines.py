"""Lines that many documents repeat, in DataFrame expressions only.

Lines are compared by hashes of 128 bits. The hashes are range-partitioned and,
within a hash, sorted by document and place, latest document first. In this
order the first line of each document is found by looking one row back. Only
places travel: the result is a small bitmap per document that tells which of
its lines stay, and the texts are not rewritten before someone asks for them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.common import documents
from framewise.sources.tables import saved as table

# White space that doesn't count at the ends of a line.
SPACE = " \t\n\x0b\x0c\r"
# Lines of one hash that are sorted together; a more frequent hash is dealt over several parts.
GROUP = 4096
# Lines per word of a bitmap.
BITS = 64


def _numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text, which tells rows of equal doc_id apart."""
    return documents(docs).withColumn("version", F.xxhash64("text"))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line whose key has enough characters: its place and two hashes of its key."""
    key = F.btrim("line", F.lit(SPACE))
    lines = docs.filter("doc_id is not null") \
        .select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line")) \
        .filter(F.char_length(key) >= min_chars).withColumn("key", key)
    # In plain ASCII, `lower` changes nothing but A-Z, and is faster.
    plain = F.octet_length("key") == F.char_length("key")
    key = F.when(plain, F.lower("key")).otherwise(F.translate("key", ascii_uppercase, ascii_lowercase))
    return lines.select("doc_id", "version", "place", key.alias("key")).select(
        "doc_id", "version", "place", F.xxhash64("key").alias("low"), F.xxhash64(F.lit(1), F.col("key")).alias("high"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines stay when repeated ones are dropped from all documents but the last.

    A line's key is the line without white space at both ends and with A-Z in
    lower case. Keys of at least `min_chars` characters that stand in at least
    `min_docs` documents lose all their lines, except in the largest doc_id
    that holds them.

    Returns a row per document that loses lines: doc_id, version (a hash of the
    text), n_dropped and keep. `keep` is a bitmap over the lines in words of 64:
    each entry skips `gap` words whose lines all stay and has a bit set in
    `bits` for each line that stays. Null texts have one empty line; rows
    without doc_id are left alone; rows of equal doc_id count as one document.
    Other columns are not read.
    """
    lines = _long_lines(_numbered(docs), min_chars)
    parts = (F.floor(F.count("*") / GROUP) + 1).alias("parts")
    often = table(lines.groupBy("low").agg(F.count("*").alias("n"), parts).filter(F.col("n") >= min_docs)
                  .select("low", "parts"), "frequent-lines")
    group = ["low", "high", "part"]
    latest = [F.desc("doc_id"), "version", "place"]
    before = F.lag("doc_id").over(Window.partitionBy(*group).orderBy(*latest))
    ordered = table(
        lines.join(often, "low").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        .repartitionByRange(*group).sortWithinPartitions(*group, *latest)
        .withColumn("first", before.isNull() | (before != F.col("doc_id"))), "ordered-lines")
    last = ordered.filter("first").groupBy("low", "high") \
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"), F.first("parts").alias("parts")) \
        .filter(F.col("docs") >= min_docs).select("low", "high", "last", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    # By part as well, so that the lines of a frequent hash stay apart.
    words = ordered.join(last, group).filter("doc_id < last") \
        .groupBy("doc_id", "version", F.shiftright("place", 6).alias("word")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, place % {BITS})")).alias("dropped"))
    return words.groupBy("doc_id", "version").agg(
        F.sum(F.bit_count("dropped")).cast("long").alias("n_dropped"),
        F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("words")) \
        .select("doc_id", "version", "n_dropped", F.transform("words", lambda x, i: F.struct(
            (x["word"] - F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1) - 1).alias("gap"),
            x["bits"].alias("bits"))).alias("keep"))


def _stays(words: Column, place: Column) -> Column:
    """Whether the line at `place` stays, by the words of a bitmap without gaps."""
    word = F.coalesce(F.get(words, F.shiftright(place, 6)), F.lit(-1).cast("long"))
    return F.call_function("shiftright", word, place.bitwiseAND(BITS - 1)).bitwiseAND(1) == 1


def kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents without the lines that `bitmaps`, from `keep_bitmaps`, drop.

    Returns doc_id, n_lines (before dropping), n_dropped and text, for each row
    of `docs`. A document that loses all its lines has an empty text.
    """
    # The words are laid out before the join, once per document and not once per line.
    words = F.flatten(F.transform("keep", lambda x: F.concat(F.array_repeat(F.lit(-1).cast("long"), x["gap"]),
                                                             F.array(x["bits"]))))
    found = bitmaps.select("doc_id", "version", "n_dropped", words.alias("words"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, place: _stays(F.col("words"), place)), "\n")
    return _numbered(docs).join(found, ["doc_id", "version"], "left").select(
        "doc_id", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("words").isNull(), F.col("text")).otherwise(kept).alias("text"))
