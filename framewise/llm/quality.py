"""Document quality by co-training a view of the text and a view of its metadata.

Two classifiers see different columns: one the characters and words of a text,
the other its source, language and length. Over several rounds each of them
labels the unlabelled documents it is most sure of, and the other one learns
from these labels. At the end both are calibrated on labelled documents that
neither was trained on, and the calibrated scores are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.hashing import mix, pieces, shingle_hashes, utf8_column, word_hashes
from framewise.session import bounded_batches

# Documents used for training at most: with a label, and without.
LABELLED = 12_000
UNLABELLED = 12_000
ROUNDS = 4
# Pseudo-labels that a view adds per round and class, as a share of the unlabelled documents.
SHARE = 0.05
CONFIDENT = 0.9
BINS = 16
SOURCES = 1024

KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*+<=>@\\^_`{|}~", b".,;:", b"\n", b" \t",
         bytes(range(192, 256))]
KIND = np.zeros((len(KINDS), 256), bool)
for _row, _bytes in zip(KIND, KINDS):
    _row[list(_bytes)] = True
TEXT_COLUMNS = len(KINDS) + 4


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character kinds, words per text, word length and variety of words and word pairs."""
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((len(size), TEXT_COLUMNS), np.float32)
    for k, kind in enumerate(KIND):
        out[:, k] = np.diff(np.r_[0, np.cumsum(kind[data])][offsets]) / size
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    out[:, -4], out[:, -3] = np.log1p(count), size / np.maximum(count, 1)
    for k, run in ((-2, 1), (-1, 2)):
        hashes, text = shingle_hashes(words, first, run)
        # Equal hashes of one text become neighbours.
        own = np.sort(mix(hashes) // np.uint64(2 ** 24) + (text.astype(np.uint64) << np.uint64(40)))
        new = np.r_[True, own[1:] != own[:-1]] if len(own) else np.zeros(0, bool)
        distinct = np.bincount((own[new] >> np.uint64(40)).astype(np.int64), minlength=len(size))
        out[:, k] = distinct / np.maximum(np.bincount(text, minlength=len(size)), 1)
    return out


def with_features(docs: DataFrame) -> DataFrame:
    """doc_id, text features and the metadata source (hashed), lang (hashed) and length; nulls form a class of their own."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, part, at in pieces(*utf8_column(batch.column(1))):
                x = text_features(part, at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), TEXT_COLUMNS)
                     .cast(pa.list_(pa.float32())), *(c.slice(i, j - i) for c in batch.columns[2:])],
                    ["doc_id", "text", "source", "lang", "length"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.pmod(F.xxhash64("source"), F.lit(SOURCES)).cast("float").alias("source"),
        F.pmod(F.xxhash64("lang"), F.lit(64)).cast("float").alias("lang"),
        F.log1p(F.coalesce(F.col("n_chars"), F.lit(0))).cast("float").alias("length")) \
        .mapInArrow(step, "doc_id long, text array<float>, source float, lang float, length float")


@dataclass
class View:
    """Additive logistic model over binned columns."""

    edges: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, edges: list[np.ndarray], steps: int = 150) -> View:
        view = cls(edges, np.zeros(sum(len(e) + 1 for e in edges)))
        cells = view.cells(x)
        each = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
        square = np.full(len(view.weights), 1e-8)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-view.weights[cells].sum(axis=1)))
            slope = np.repeat(each * (p - y), cells.shape[1])
            g = np.bincount(cells.ravel(), slope, len(view.weights)) + 1e-4 * view.weights
            square += g * g
            view.weights -= 0.3 * g / np.sqrt(square)
        return view

    def cells(self, x: np.ndarray) -> np.ndarray:
        start = np.cumsum([0, *(len(e) + 1 for e in self.edges[:-1])])
        return np.stack([np.searchsorted(e, x[:, k], "right") + start[k] for k, e in enumerate(self.edges)], axis=1)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.weights[self.cells(x)].sum(axis=1)


@dataclass
class Quality:
    """Both views with the slope of each and the common offset that calibrate them."""

    text: View
    metadata: View
    calibration: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = (np.clip(v.logit(x), -12, 12) for v, x in ((self.text, text), (self.metadata, metadata)))
        u, v, w = self.calibration
        return tuple(1 / (1 + np.exp(-z)) for z in (u * a + v * b + w, a, b))


def _calibrate(a: np.ndarray, b: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression on both logits by Newton's method; slopes are kept from turning negative."""
    x, w = np.stack([a, b, np.ones(len(a))], axis=1), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        w = w - np.linalg.solve(hessian, x.T @ (p - y) + 1e-2 * w)
    return np.r_[np.maximum(w[:2], 0), w[2]]


def co_train(rows: pd.DataFrame) -> Quality:
    """Fit both views. `rows` has text, source, lang, length and label (0, 1 or missing)."""
    x = [np.stack(rows["text"]) if len(rows) else np.zeros((0, TEXT_COLUMNS), np.float32),
         rows[["source", "lang", "length"]].to_numpy(np.float32)]
    y = rows["label"].to_numpy(np.float64)
    known = np.flatnonzero(~np.isnan(y))
    held, train = known[::4], np.setdiff1d(known, known[::4])
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [[np.unique(np.quantile(x[0][:, k], cuts)) if len(rows) else np.zeros(0) for k in range(TEXT_COLUMNS)],
             [np.arange(1, SOURCES) - 0.5, np.arange(1, 64) - 0.5,
              np.unique(np.quantile(x[1][:, 2], cuts)) if len(rows) else np.zeros(0)]]
    target = [np.full(len(y), np.nan), np.full(len(y), np.nan)]
    for t in target:
        t[train] = y[train]

    def fitted(v: int) -> View:
        have = np.flatnonzero(~np.isnan(target[v]))
        return View.fit(x[v][have], target[v][have], edges[v])

    views = [fitted(0), fitted(1)]
    for _ in range(ROUNDS if len(train) else 0):
        for v in (0, 1):
            other = target[1 - v]
            free = np.flatnonzero(np.isnan(y) & np.isnan(other))
            p = 1 / (1 + np.exp(-np.clip(views[v].logit(x[v][free]), -30, 30)))
            most = int(SHARE * np.isnan(y).sum())
            for label, sure in ((1, p), (0, 1 - p)):
                best = np.argsort(-sure, kind="stable")[:most]
                other[free[best[sure[best] >= CONFIDENT]]] = label
        views = [fitted(0), fitted(1)]
    logits = [np.clip(v.logit(part[held]), -12, 12) for v, part in zip(views, x)]
    return Quality(*views, _calibrate(*logits, y[held]))


def train(docs: DataFrame, labels: DataFrame) -> Quality:
    """Fit on a bounded sample: the LABELLED and UNLABELLED documents whose ids hash lowest.

    Labels other than 0 and 1 count as missing. Without labels every score is 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("float").alias("label")) \
        .filter("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id").limit(LABELLED).unionByName(
        docs.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().join(known, "doc_id", "left_anti")
        .orderBy(order, "doc_id").limit(UNLABELLED).withColumn("label", F.lit(None).cast("float")))
    # The number of chosen ids is bounded, so every task can hold them.
    sample = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = with_features(sample).join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True)
    return co_train(rows)


def scored(docs: DataFrame, model: Quality) -> DataFrame:
    """Quality of each document from 0 to 1: doc_id, score, text_score and metadata_score.

    Reads text, source, lang and n_chars. Null text counts as empty, other
    nulls as a value of their own. Repeated rows give equal rows.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1).flatten().to_numpy().reshape(-1, TEXT_COLUMNS)
            metadata = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(s.astype(np.float64)) for s in shared.value.scores(text, metadata))],
                ["doc_id", "score", "text_score", "metadata_score"])

    return with_features(docs).mapInArrow(step, "doc_id long, score double, text_score double, metadata_score double")
