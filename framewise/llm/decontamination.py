"""Documents that hold passages of a benchmark, found by fingerprints of item-sized windows.

For an item of n words, the windows of n words of every document are
candidates. Only windows that are aligned with a shingle of the item can be
similar to it, so only those get a SimHash fingerprint. Fingerprints are cut
into blocks: two that differ in at most RADIUS bits differ in at most
RADIUS // BLOCKS bits in one block at least, so comparing blocks first finds
every fingerprint within the radius. The weighted Jaccard similarity of the
shingles, with their counts as weights, then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import documents
from framewise.llm.hashing import U64, pieces, shingle_hashes, utf8_column, word_hashes
from framewise.session import bounded_batches

WORDS = 5
SIMILARITY = 0.75
# At a similarity of 0.75, fingerprints of 64 bits differ in 11 bits on average, with a deviation of 3.
RADIUS = 24
BLOCKS = 4
# Benchmark text that one pass over the documents compares; more text takes more passes.
PASS_BYTES = 32 << 20


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """SimHash: each bit is the majority of that bit over all shingles, repeated ones counting again."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).view(np.uint64)[0]


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Sum of the smaller counts over the sum of the larger ones."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


class BenchmarkIndex:
    """Items by their length in words, and the shingles at which their windows are aligned."""

    def __init__(self, items: list[tuple[int, str]]):
        self.by_length: dict[int, list[int]] = defaultdict(list)
        self.ids, self.counts, prints, shingle, item, offset = [], [], [], [], [], []
        for key, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            words, first = word_hashes(data, np.array([0, len(data)]))
            if not len(words):
                continue
            hashes, _ = shingle_hashes(words, first, min(len(words), WORDS))
            self.by_length[len(words)].append(len(self.ids))
            shingle.append(hashes)
            item += [len(words)] * len(hashes)
            offset += range(len(hashes))
            self.ids.append(key)
            self.counts.append(Counter(hashes.tolist()))
            prints.append(fingerprint(hashes))
        self.prints = np.array(prints, U64)
        alignments = np.unique(np.rec.fromarrays(
            [np.concatenate(shingle) if shingle else np.zeros(0, U64), np.array(item, np.int64), np.array(offset, np.int64)],
            names="shingle,length,offset"))
        self.shingle, self.length, self.offset = (alignments[n].copy() for n in ("shingle", "length", "offset"))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingle >> U64(42)] = True
        self.short = sorted({n for n in self.by_length if n < WORDS})

    def within_radius(self, value: np.uint64, length: int) -> list[int]:
        """Items of `length` words whose fingerprints differ from `value` in at most RADIUS bits."""
        items = np.array(self.by_length[length])
        differ = (self.prints[items] ^ value).view(np.uint16).reshape(-1, BLOCKS)
        per_block = np.bitwise_count(differ)
        close = (per_block <= RADIUS // BLOCKS).any(axis=1)
        return items[close][per_block[close].sum(axis=1) <= RADIUS].tolist()

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Text index, item index, first word, words and similarity of the best window per text and item."""
        words, first = word_hashes(data, offsets)
        windows = set()
        for size in (*self.short, WORDS):
            # Of a text or window of fewer words, the whole sequence is the shingle.
            hashes, text = shingle_hashes(words, first, size)
            hits = np.flatnonzero(self.maybe[hashes >> U64(42)])
            begin = np.searchsorted(self.shingle, hashes[hits], "left")
            count = np.searchsorted(self.shingle, hashes[hits], "right") - begin
            hits, begin, count = hits[count > 0], begin[count > 0], count[count > 0]
            if not len(hits):
                continue
            at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            hit = np.repeat(hits, count)
            own = text[hit]
            place = hit - np.searchsorted(text, own)  # word of the text at which the shingle starts
            length = self.length[at]
            fits = (length >= WORDS) if size == WORDS else (length == size)
            total = first[own + 1] - first[own]
            start = np.maximum(np.minimum(place - self.offset[at], total - length), 0)
            windows.update(zip(own[fits].tolist(), start[fits].tolist(), length[fits].tolist()))
        best, known = {}, {}
        for own, start, length in sorted(windows):
            a = first[own] + start
            part = words[a:min(a + length, first[own + 1])]
            key = part.tobytes(), length
            if key not in known:
                hashes, _ = shingle_hashes(part, np.array([0, len(part)]), min(length, WORDS))
                count = Counter(hashes.tolist())
                known[key] = [(i, s) for i in self.within_radius(fingerprint(hashes), length)
                              if (s := weighted_similarity(count, self.counts[i])) >= SIMILARITY]
            for i, similarity in known[key]:
                if similarity > best.get((own, i), (0, 0, 0.0))[2]:
                    best[own, i] = start, len(part), similarity
        return ((own, i, *found) for (own, i), found in sorted(best.items()))


def _indexes(benchmark: DataFrame) -> Iterator:
    """One shared index for each PASS_BYTES of benchmark text; items with null text are left out."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document with each benchmark item it holds.

    Returns doc_id, item_id, first_word and n_words of the most similar
    window, and its similarity of at least 0.75. Null and empty texts and
    items match nothing. Repeated rows give repeated results; an empty
    benchmark or table gives none. Other columns are not read.
    """
    bounded_batches(docs.sparkSession)
    docs = documents(docs)
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    out = docs.sparkSession.createDataFrame([], schema)

    def search(shared) -> DataFrame:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [(batch.column(0)[i + own].as_py(), index.ids[item], *found)
                        for i, _, part, at in pieces(*utf8_column(batch.column(1)))
                        for own, item, *found in index.matches(part, at)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 5,
                                                          [pa.int64()] * 4 + [pa.float64()])],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return docs.mapInArrow(step, schema)

    for n, shared in enumerate(_indexes(benchmark)):
        out = out.unionByName(search(shared)) if n else search(shared)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns unchanged, whose text holds no benchmark item."""
    bounded_batches(docs.sparkSession)
    place = docs.columns.index("text")
    for shared in _indexes(benchmark):
        def step(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for i, _, part, at in pieces(*utf8_column(batch.column(place))):
                    keep[[i + m[0] for m in shared.value.matches(part, at)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(step, docs.schema)
    return docs
