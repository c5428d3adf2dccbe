"""Exact ranked search for the documents that match a set of queries best.

A document's score is the inner product of the query's term weights and the
document's term values, which grow with a term's frequency and fall with the
document's length. Each task puts its documents into ball trees. A node knows
the centroid of its documents and, for each small group of terms, the largest
distance from it; both bound every score below the node. A query visits nodes by
descending bound and stops where no score can enter its best k any more. Scores
are integers and computed exactly at the leaves.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from framewise.llm.common import documents
from framewise.llm.hashing import LOWER, U64, pieces, prefix_hashes, range_hashes, utf8_column, word_ranges
from framewise.llm.parts import ranges
from framewise.session import bounded_batches
from framewise.sources.tables import saved as table

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    BETWEEN[first:last + 1] = False

# Queries that are searched together: at most so many, and no more once they have so many terms.
QUERIES = 512
TERMS = 8192
# Documents of a tree and of a leaf.
TREE = 8192
LEAF = 32
# Neighbouring terms that share a radius.
WIDTH = 2
# Numbers that all nodes of a tree may hold; with more terms, leaves are larger.
CELLS = 4 << 20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term and, per text, the index of its first term."""
    starts, stops, first = word_ranges(data, offsets, BETWEEN)
    return range_hashes(prefix_hashes(LOWER[data]), starts, stops), first


class Queries(NamedTuple):
    """Queries as sparse vectors over their own vocabulary."""

    vocabulary: np.ndarray  # hashes, ascending
    terms: list[np.ndarray]  # places in the vocabulary
    counts: list[np.ndarray]


def _parsed(texts: list[str]) -> Queries:
    hashes = [_terms(*utf8_column(pa.array([t])))[0] for t in texts]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, U64)
    found = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return Queries(vocabulary, [t for t, _ in found], [n for _, n in found])


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with terms: how many it has, and which of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[vocabulary >> U64(44)] = True
        for batch in batches:
            for i, j, part, at in pieces(*utf8_column(batch.column(1))):
                hashes, first = _terms(part, at)
                length = np.diff(first)
                near = np.flatnonzero(maybe[hashes >> U64(44)])
                place = np.searchsorted(vocabulary, hashes[near])
                same = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes[near]
                text = np.searchsorted(first, near[same], side="right") - 1
                pair, count = np.unique(text * len(vocabulary) + place[same], return_counts=True)
                edge = np.searchsorted(pair, np.arange(j - i + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(length.astype(np.int64)),
                     pa.ListArray.from_arrays(edge, pa.array((pair % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(edge, pa.array(count.astype(np.int32)))],
                    ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(length > 0))

    return docs.mapInArrow(step, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _holders(counted: DataFrame, size: int) -> np.ndarray:
    """For each term of the vocabulary, the number of documents that hold it."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])

    found = counted.select("terms").mapInArrow(step, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


class Vectors:
    """Sparse vectors of documents, one after the other; each has a term at least."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.size, self.terms, self.values = ids, size, terms, values
        self.start = np.cumsum(size) - size

    def take(self, rows: np.ndarray) -> Vectors:
        at = ranges(self.start[rows], self.size[rows])
        return Vectors(self.ids[rows], self.size[rows], self.terms[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each vector with a dense one."""
        return np.add.reduceat(self.values * dense[self.terms], self.start)


def _halves(docs: Vectors, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both halves, cut across the line between two documents that lie far apart."""
    squares = np.add.reduceat(docs.values.astype(float) ** 2, docs.start)

    def dense(row: int) -> np.ndarray:
        one, out = docs.take(np.array([row])), np.zeros(size)
        out[one.terms] = one.values
        return out

    centre = np.bincount(docs.terms, docs.values, size) / len(docs.ids)
    one = dense(int(np.argmax(squares - 2 * docs.times(centre))))
    other = dense(int(np.argmax(squares - 2 * docs.times(one))))
    by = np.argsort(docs.times(other - one), kind="stable")
    return by[:len(by) // 2], by[len(by) // 2:]


def _ball(docs: Vectors, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroid, and the largest distance from it within each group of terms."""
    centre = np.bincount(docs.terms, docs.values, size) / len(docs.ids)
    n_groups = -(-size // WIDTH)
    own = np.add.reduceat(centre ** 2, np.arange(0, size, WIDTH))
    # Distances of documents that hold terms of a group; the others are as far away as the centroid is from 0.
    key = np.repeat(np.arange(len(docs.ids)), docs.size) * n_groups + docs.terms // WIDTH
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    near = centre[docs.terms]
    change = np.add.reduceat((docs.values - near) ** 2 - near ** 2, first)
    farthest = np.zeros(n_groups)
    np.maximum.at(farthest, key[first] % n_groups, change)
    return centre, np.sqrt(np.maximum(own + farthest, 0))


class Tree(NamedTuple):
    """Nodes, the root first: centroids, radii, the first of a node's two children, and the documents of leaves."""

    centres: np.ndarray
    radii: np.ndarray
    children: list[int | None]
    leaves: dict[int, Vectors]


def _tree(docs: Vectors, size: int, leaf: int = LEAF) -> Tree:
    leaf = max(leaf, 2 * size * len(docs.ids) // CELLS)
    parts, balls, children, leaves = [docs], [], [], {}
    for part in parts:  # grows meanwhile
        balls.append(_ball(part, size))
        if len(part.ids) <= leaf:
            leaves[len(children)] = part
            children.append(None)
        else:
            children.append(len(parts))
            parts += [part.take(rows) for rows in _halves(part, size)]
    return Tree(np.array([c for c, _ in balls]), np.array([r for _, r in balls]), children, leaves)


class Best:
    """The k best documents of a query so far, equal scores by smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1  # lower scores can't enter

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            ids, scores = np.r_[self.ids, ids[enough]], np.r_[self.scores, scores[enough]]
            by = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[by], scores[by]
            if len(by) == self.k:
                self.least = int(self.scores[-1])


def _visit(tree: Tree, bounds: np.ndarray, query: np.ndarray, best: Best) -> None:
    """Search one tree, nodes with a higher bound first, until no score below them can enter."""
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, node = heappop(waiting)
        if -bound < best.least:
            return
        child = tree.children[node]
        if child is None:
            leaf = tree.leaves[node]
            best.add(leaf.ids, leaf.times(query))
        else:
            for node in (child, child + 1):
                heappush(waiting, (max(bound, -bounds[node]), node))


def _found(counted: DataFrame, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """For each query the k best documents of every task: query, doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        size, n_queries = len(weights), len(queries.terms)
        dense = np.zeros((size, n_queries))
        for q, (terms, counts) in enumerate(zip(queries.terms, queries.counts)):
            dense[terms, q] = weights[terms] * counts
        length = np.sqrt(np.add.reduceat(dense ** 2, np.arange(0, size, WIDTH)))
        best = [Best(k) for _ in range(n_queries)]

        def search(parts: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(parts).combine_chunks()
            doc_id, n, terms, counts = (c.chunk(0) for c in rows.columns)
            times, held = counts.flatten().to_numpy().astype(np.int64), terms.value_lengths().to_numpy().astype(np.int64)
            mean = 75 + 25 * n.to_numpy() * n_docs // n_terms
            values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(mean, held))
            tree = _tree(Vectors(doc_id.to_numpy(), held, terms.flatten().to_numpy(), values), size, LEAF)
            # Room for the rounding of sums, which is far smaller than a billionth.
            bounds = (tree.centres @ dense + tree.radii @ length) * (1 + 1e-9) + 1
            query = np.zeros(size, np.int64)
            for q, (own, counts) in enumerate(zip(queries.terms, queries.counts)):
                query[own] = weights[own] * counts
                _visit(tree, bounds[:, q], query, best[q])
                query[own] = 0

        parts, waiting = [], 0
        for batch in batches:
            parts.append(batch)
            waiting += batch.num_rows
            if waiting >= TREE:
                search(parts)
                parts, waiting = [], 0
        if waiting:
            search(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(n_queries), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["query", "doc_id", "score"])

    return counted.filter("size(terms) > 0").mapInArrow(step, "query long, doc_id long, score long")


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks whose terms fit each task; one with more terms makes a block of its own."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        n = len(_parsed([row["text"]]).vocabulary)
        if block and (len(block) >= QUERIES or size + n > TERMS):
            yield block
            block, size = [], 0
        if n:
            block.append(row)
            size += n
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k documents with the highest scores for each query.

    `docs` has doc_id and text, `queries` item_id and text. Terms are runs of
    ASCII letters and digits and characters beyond ASCII, with A-Z in lower
    case. A query's score sums, over its terms with repeats, the term's weight
    floor(1000 * ln((2 N + 2) / (2 df + 1))) times 10**9 tf div (1000 tf + 12 m),
    where m = 75 + 25 n N div L relates the document's n terms to the average.

    Returns item_id, rank (from 1), doc_id and score; equal scores stand by
    ascending doc_id. Documents that share no term of positive weight with a
    query are left out, so a query may have fewer than k rows or none. Null
    texts have no terms. Repeated documents are ranked each; repeated queries
    count once; documents without an id take no part. Other columns are not read.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    queries = queries.select("item_id", F.col("text").cast("string").alias("text")).distinct().na.fill("", ["text"])
    schema = queries.select(F.lit(0).cast("long").alias("query"), "item_id").schema
    result = None
    for block in _blocks(queries):
        parsed = _parsed([row["text"] for row in block])
        counted = table(_term_counts(documents(docs).filter("doc_id is not null"), parsed.vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                            for df in _holders(counted, len(parsed.vocabulary))], np.int64)
        top = _found(counted, parsed, weights, n_docs, n_terms or 1, k)
        # A query's documents are first reduced in parts, as each task brings its own k.
        top = top.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        for keys in (["query", "part"], ["query"]):
            by = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            top = top.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= k)
        ids = spark.createDataFrame([(q, row["item_id"]) for q, row in enumerate(block)], schema)
        named = top.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        result = named if result is None else result.unionByName(named)
    if result is None:
        return queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                              F.lit(0).cast("long").alias("score")).limit(0)
    return result
