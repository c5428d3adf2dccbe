"""Token ids in a compact file format, for training runs that read them in order.

A file row is a block of whole documents in ascending id order. Within a
block, ids are replaced by their frequency rank, so frequent ids need one byte.
Ranks are stored in one to four bytes each; the lengths stand apart, two bits
per id, four ids to a control byte. A decoder therefore looks up all lengths of
a control byte at once in a table and never branches per id.

Each block carries its own rank table, so it can be read alone and later files
never change earlier ones. Blocks are Parquet rows, which gives them atomic
commits on any storage.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.common import documents
from framewise.llm.parts import SLICE, ranges
from framewise.session import bounded_batches

BLOCK_IDS = 4 << 20
SCHEMA = ("file int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "by_rank binary, control binary, data binary")

# For each control byte, which bytes of four little-endian 32-bit numbers are stored.
STORED = np.array([[byte <= (control >> (2 * k)) & 3 for k in range(4) for byte in range(4)]
                   for control in range(256)])


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by descending frequency, control bytes and data bytes."""
    count = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    by_rank = np.argsort(-count, kind="stable")[:np.count_nonzero(count)].astype("<u4")
    rank = np.zeros(len(count), "<u4")
    rank[by_rank] = np.arange(len(by_rank), dtype="<u4")
    values = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    values[:len(ids)] = rank[ids]
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return by_rank.tobytes(), control.tobytes(), values.view(np.uint8)[STORED[control].reshape(-1)].tobytes()


def unpack(by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that `pack` was given, as unsigned 32-bit numbers."""
    stored = STORED[np.frombuffer(control, np.uint8)].reshape(-1)
    values = np.zeros(len(stored), np.uint8)
    values[stored] = np.frombuffer(data, np.uint8)
    return np.frombuffer(by_rank, "<u4")[values.view("<u4")[:n]] if n else np.zeros(0, "<u4")


# Punctuation after a word is encoded by itself, so it can be parted from the word beforehand. Not so where it may
# belong to a contraction or to a special token.
ENDING = r"([a-zß-öø-ÿа-яё])([!-&(-;=-@\[-`{}~]+)([ \n]|$)"
# Distinct parts of texts that a worker remembers before it starts over.
REMEMBERED = 1 << 19
# Words that the tokenizer gets as one text.
TOGETHER = 100


def _lower(text: str) -> str:
    """The text in lower case, where that commutes with the tokenizer's own normalisation and can't make a special token."""
    lower = text.lower()
    known = "\u03a3" not in text and "<|" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)
    return lower if known else text


class _Encoder:
    """Encodes texts by their parts between white space. A worker encodes each distinct part once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full, self.plain = (Tokenizer.from_file(path) for _ in range(2))
        # Words of lower-case letters are in normal form and need no split but at white space.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # The last id of a word is told by its suffix. Unless every letter has one with it, words can't be encoded together.
        suffix, vocabulary = self.plain.model.end_of_word_suffix, self.plain.get_vocab()
        marked = bool(suffix) and all(c + suffix in vocabulary for c in pre_tokenizers.ByteLevel.alphabet())
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if marked and token.endswith(suffix)]] = True
        self.together = TOGETHER if marked else 1
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, parts: np.ndarray, simple: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and the number of ids of each."""
        size = self.together if simple else 1
        texts = [" ".join(parts[k:k + size]) for k in range(0, len(parts), size)]
        found = [e.ids for e in (self.plain if simple else self.full).encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        if size > 1:
            return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
        return ids, np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, new: pa.Array) -> None:
        parts = new.to_numpy(zero_copy_only=False)
        simple = np.fromiter((p.isalpha() and p.islower() and is_normalized("NFC", p) for p in parts), bool, len(parts))
        order = np.argsort(simple, kind="stable")
        ids, lengths = [self.ids], [self.lengths]
        for kind in (False, True):
            chosen = parts[simple == kind]
            for k in range(0, len(chosen), SLICE):
                some = self._encode(chosen[k:k + SLICE], kind)
                ids.append(some[0])
                lengths.append(some[1])
        self.parts = pa.concat_arrays([self.parts, new.take(pa.array(order))])
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        lower = pa.array([_lower(t) for t in texts.to_pylist()], pa.large_string())
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, ENDING, r"\1 \2\3"))
        parts = split.flatten().dictionary_encode()
        if len(self.parts) > REMEMBERED:
            self.forget()
        self._learn(parts.dictionary.filter(pc.invert(pc.is_in(parts.dictionary, self.parts))))
        part = pc.index_in(parts.dictionary, self.parts).to_numpy()[parts.indices.to_numpy()]
        lengths = self.lengths[part]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(split.value_lengths().to_numpy())]]
        return self.ids[ranges(self.starts[part], lengths)], np.diff(ends)


@cache
def _encoder(name: str) -> _Encoder:
    return _Encoder(SparkFiles.get(name))


def write(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text, end it with `end_id` and write all ids to a new folder `path`.

    The tokenizer must encode parts between white space independently of each
    other. Null and empty texts have only the end id. Documents are written in
    ascending doc_id order, null ids first; rows with equal ids keep the order
    of their texts. An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, file = _encoder(name), TaskContext.get().partitionId()
        block, keys, lengths, ids = 0, [], [], []

        def row() -> pa.RecordBatch:
            flat, length = np.concatenate(ids), np.concatenate(lengths)
            values = [file, block, len(flat), pa.concat_arrays(keys), length, *pack(flat)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) if pa.types.is_list(t)
                 else pa.array([v], t) for v, t in zip(values, types)],
                ["file", "block", "n_ids", "doc_ids", "lengths", "by_rank", "control", "data"])

        for batch in batches:
            flat, count = encode(batch.column(1))
            keys.append(batch.column(0))
            lengths.append(count + 1)
            ids.append(np.insert(flat, np.cumsum(count), end_id))
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield row()
                block, keys, lengths, ids = block + 1, [], [], []
        if ids:
            yield row()

    documents(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(step, SCHEMA).write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at `path`: doc_id, start (ids of all documents before it) and ids."""
    blocks = spark.read.schema(SCHEMA).parquet(path)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {n: batch.column(n)[r] for n in ("by_rank", "control", "data")}
                ids = unpack(*(v.as_py() for v in row.values()), batch.column("n_ids")[r].as_py())
                length = batch.column("lengths")[r].values.to_numpy()
                edge = np.r_[0, np.cumsum(length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(n)[r].as_py()] * len(length), pa.int32()) for n in ("file", "block")]
                    + [batch.column("doc_ids")[r].values, pa.array(edge[:-1]),
                       pa.ListArray.from_arrays(edge.astype(np.int32), pa.array(ids.astype(np.int32)))],
                    ["file", "block", "doc_id", "within", "ids"])

    decoded = blocks.mapInArrow(step, "file int, block int, doc_id long, within long, ids array<int>")
    # One row per block of millions of ids.
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    first = blocks.select("file", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    return decoded.join(F.broadcast(first), ["file", "block"]) \
        .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Per document its start, number of ids and the CRC-32 of the ids as little-endian 32-bit numbers."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            flat, count = ids.flatten().to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
            edge = np.r_[0, np.cumsum(count)].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(count.astype(np.int64)),
                 pa.array([zlib.crc32(flat[a:b]) for a, b in zip(edge[:-1], edge[1:])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(step, "doc_id long, start long, n_tokens long, ids_crc32 long")
