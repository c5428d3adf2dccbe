"""Byte-level BPE: texts to token ids and back, by replaying merges over many words at once.

Distinct words of similar length stand below each other in a table of tokens.
Each turn applies the next merge of every word, so a table takes as many turns
as its words have bytes. Long words would take too many: they are laid out as
one row of bytes, and an index from merge rank to the positions where its pair
stands lets every merge be applied in rank order to all of them together. Both
ways give the ids of encoding each word by itself.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.common import documents
from framewise.llm.hashing import pieces, utf8_column
from framewise.llm.parts import PartIds, ranges
from framewise.session import bounded_batches

# Splits text into words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
# Most bytes of the words that share a table; longer words are merged in rank order.
WIDTHS = (8, 16, 32)


def load_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) }


class MergeReplay:
    """Encodes lists of words by the merges that `ranks` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: r for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] + [NONE], np.int32)
        every = np.arange(256)
        self.byte_ranks = self.rank_of(np.repeat(self.byte_ids[every], 256), np.tile(self.byte_ids[every], 256))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NONE where there is none."""
        key = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == key, self.ranks[at], NONE)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        # The ids of a word stand where its first bytes were.
        ids, counts = np.zeros(len(data), np.int32), np.zeros(len(words), np.int64)
        for low, high in zip((0, *WIDTHS), WIDTHS):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            if len(some):
                counts[some] = self._side_by_side(data, starts[some], lengths[some], ids)
        long = np.flatnonzero(lengths > WIDTHS[-1])
        if len(long):
            found, counts[long] = self._in_rank_order([words[i] for i in long.tolist()])
            ids[ranges(starts[long], counts[long])] = found
        return ids[ranges(starts, counts)], counts

    def _side_by_side(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Write the ids of the words at `starts` to the same places of `ids`; returns how many each word has."""
        # Column 0 and those behind a word hold -1, which merges with nothing.
        column = np.arange(int(lengths.max()) + 2)
        inside = (column > 0) & (column <= lengths[:, None])
        byte = np.zeros(inside.shape, np.int64)
        byte[inside] = data[ranges(starts, lengths)]
        token = np.where(inside, self.byte_ids[byte], np.int32(-1))
        rank = np.full(inside.shape, NONE)
        rank[:, :-1] = np.where(inside[:, :-1] & inside[:, 1:], self.byte_ranks[byte[:, :-1] * 256 + byte[:, 1:]], NONE)
        counts, word = lengths.copy(), np.arange(len(lengths))
        while len(word):
            place = rank.argmin(axis=1)
            least = rank[np.arange(len(word)), place]
            done = least == NONE
            if done.any():
                own = word[done]
                ids[ranges(starts[own], counts[own])] = token[done][token[done] >= 0]
                token, rank, place, least, word = (x[~done] for x in (token, rank, place, least, word))
            # Every word loses the token right of its merge, and so the table a column.
            before = np.arange(token.shape[1] - 1) <= place[:, None]
            token, rank = (np.where(before, x[:, :-1], x[:, 1:]) for x in (token, rank))
            row = np.arange(len(word))
            token[row, place] = least
            rank[row, place - 1] = self.rank_of(token[row, place - 1], least)
            rank[row, place] = self.rank_of(least, token[row, place + 1])
            counts[word] -= 1
        return counts

    def _in_rank_order(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        token = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        ends = np.cumsum(lengths)
        # One more position, n, stands for "no neighbour".
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        last = ends[lengths > 0] - 1
        after[last] = n
        before[np.r_[0, last[:-1] + 1] if len(last) else last] = n
        token = np.r_[token, np.int32(0)]
        alive = np.ones(n, bool)
        rank = np.full(n + 1, NONE)
        inner = np.flatnonzero(after[:n] < n)
        rank[inner] = self.rank_of(token[inner], token[after[inner]])

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def add(place: np.ndarray) -> None:
            value = rank[place]
            by = np.argsort(value, kind="stable")
            value, place = value[by], place[by]
            stop = int(np.searchsorted(value, NONE))
            cut = np.flatnonzero(value[1:stop] != value[:stop - 1]) + 1 if stop else value[:0]
            edge = [0, *cut.tolist(), stop]
            for r, i, j in zip(value[edge[:-1]].tolist() if stop else (), edge[:-1], edge[1:]):
                if r not in index:
                    heapq.heappush(waiting, r)
                index[r].append(place[i:j])

        add(inner)
        while waiting:
            r = heapq.heappop(waiting)
            found = index.pop(r)
            place = found[0] if len(found) == 1 else np.concatenate(found)
            place = place[rank[place] == r]
            if len(found) > 1:
                place = np.unique(place)
            if not len(place):
                continue
            if len(place) > 1:
                chained = np.r_[False, after[place[:-1]] == place[1:]]
                if chained.any():  # of overlapping pairs, as in "aaa", the left one merges
                    at = np.arange(len(place))
                    run = np.maximum.accumulate(np.where(chained, 0, at))
                    place = place[(at - run) % 2 == 0]
            gone = after[place]
            follow = after[gone]
            token[place] = r
            after[place] = follow
            before[follow] = place
            alive[gone] = False
            rank[gone] = NONE
            near = before[place]
            touched = np.concatenate([place, near[near < n]])
            right = after[touched]
            rank[touched] = np.where(right < n, self.rank_of(token[touched], token[right]), NONE)
            add(touched)
        kept = np.r_[0, np.cumsum(alive)]
        return token[:n][alive], kept[ends] - kept[ends - lengths]


@cache
def _encoder(name: str) -> tuple[PartIds, regex.Pattern]:
    with open(SparkFiles.get(name), "rb") as file:
        replay = MergeReplay(load_ranks(file.read()))
    pattern = regex.compile(PATTERN)

    def encode(parts: list) -> tuple[np.ndarray, np.ndarray]:
        # A part in a tuple stands as it is; any other follows a space.
        split = [pattern.findall(p[0] if type(p) is tuple else " " + p) for p in parts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        ids, lengths = replay([w.encode() for ws in split for w in ws])
        total = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]]
        return ids, np.diff(total)

    return PartIds(encode), pattern


# Spaces inside longer white space belong to one word with their neighbours.
RUNS = regex.compile(r"\s (?:\s|$)")


def ship(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors and return the name they find it under."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of each text: rows (doc_id, ids).

    `ranks_path` is a file of base64 tokens and ranks. Null and empty texts
    have no ids. Special tokens aren't recognised. Repeated rows give equal
    rows; other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    name = ship(docs.sparkSession, ranks_path)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_ids, pattern = _encoder(name)
        for batch in batches:
            # A word is a Python object here, far larger than its text, so only a piece of the batch is split at once.
            for i, j, _, _ in pieces(*utf8_column(batch.column(1))):
                texts = []
                for text in batch.column(1).slice(i, j - i).to_pylist():
                    if RUNS.search(text):
                        texts.append([(w,) for w in pattern.findall(text)])
                    else:
                        texts.append(text.split(" "))
                        texts[-1][0] = (texts[-1][0],)
                ids, counts = part_ids(texts)
                offsets = np.r_[0, np.cumsum(counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids))],
                    ["doc_id", "ids"])
        # The worker goes on with other jobs, which need the room.
        part_ids.forget()

    return documents(docs).mapInArrow(step, "doc_id long, ids array<int>")


@cache
def _tokens(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    with open(SparkFiles.get(name), "rb") as file:
        ranks = load_ranks(file.read())
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
    return data, np.cumsum(lengths) - lengths, lengths


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Bytes that the ids of each row stand for: rows (doc_id, ids, decoded). Null ids give null."""
    name = ship(encoded.sparkSession, ranks_path)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = _tokens(name)
        for batch in batches:
            ids = batch.column(1)
            flat = ids.flatten().to_numpy()
            counts = ids.value_lengths().fill_null(0).to_numpy()
            edge = np.r_[0, np.cumsum(counts)]
            out = []
            for i, j, _, _ in pieces(flat, edge, 1 << 18):
                own = flat[edge[i]:edge[j]]
                text = data[ranges(starts[own], lengths[own])].tobytes()
                byte = np.r_[0, np.cumsum(lengths[own])][edge[i:j + 1] - edge[i]].tolist()
                out += [text[a:b] for a, b in zip(byte[:-1], byte[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(out, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False))],
                ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(step, "doc_id long, ids array<int>, decoded binary")


def digests(decoded: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded bytes, to compare encodings cheaply."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
