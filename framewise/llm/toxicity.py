"""Toxicity scores from a linear classifier that is indifferent to which group a text mentions.

Features are the words of a text and their first letters, so that inflected
or compounded insults of many languages share weight. For every labelled text
that mentions a group, a counterfactual copy names another group instead, and
training penalises the difference between both scores. A neutral mention of a
group therefore gets no weight of its own.

Weights are never negative: friendly text around an insult doesn't excuse it,
and a long clean text gathers no evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.hashing import LOWER, U64, pieces, prefix_hashes, range_hashes, utf8_column, word_ranges
from framewise.session import bounded_batches, cut_lineage

# Terms for groups of people that a counterfactual copy exchanges within a row.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "old", "young"],
    ["frauen", "männer"], ["muslime", "christen", "juden"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
NEXT_TERM = {a: b for row in IDENTITY_TERMS for a, b in zip(row, row[1:] + row[:1])}
# Letters beyond ASCII that count as i and s when case is ignored.
FOLDED = str.maketrans("İıſ", "iis")
MENTION = re.compile(r"\b(" + "|".join(NEXT_TERM) + r")\b", re.IGNORECASE)

# Features share this many weights, a power of two.
WEIGHTS = 1 << 20
# Labelled texts used for training at most, of each label.
TRAINING_TEXTS = 12_000
PREFIXES = (4, 5, 6)

# Everything in ASCII but letters and digits separates words here.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight index of each word and word beginning, and the text it lies in."""
    starts, stops, first = word_ranges(data, offsets, SEPARATORS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefix = prefix_hashes(LOWER[data])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    out, owner = [range_hashes(prefix, starts, stops)], [text]
    for n in PREFIXES:
        longer = stops - starts > n
        out.append(range_hashes(prefix, starts[longer], starts[longer] + n) + U64(n))
        owner.append(text[longer])
    return (np.concatenate(out) % U64(WEIGHTS)).astype(np.int64), np.concatenate(owner)


def _of_text(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(features(data, np.array([0, len(data)]))[0]).astype(np.int32)


def _swapped(text: str) -> str:
    """The text with each mentioned group replaced by another one."""
    return MENTION.sub(lambda m: NEXT_TERM[m[0].translate(FOLDED).lower()], text)


def training_rows(texts: DataFrame) -> DataFrame:
    """Features of labelled texts (text, label), and of their counterfactual copies where a group is named."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_pylist()
            other = [_of_text(_swapped(t)).tobytes() if MENTION.search(t) else None for t in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_of_text(t).tobytes() for t in rows], pa.binary()), pa.array(other, pa.binary()),
                 batch.column(1)], ["features", "swapped", "label"])

    return texts.select("text", "label").mapInArrow(step, "features binary, swapped binary, label int")


def telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """Whether features in so many texts of each kind are clearly more frequent in toxic ones, at least ten times."""
    rate = (toxic + clean) / (n_toxic + n_clean)
    score = (toxic / n_toxic - clean / n_clean) / np.sqrt(
        np.maximum(rate * (1 - rate), 1e-9) * (1 / n_toxic + 1 / n_clean))
    return (score > 4) & (toxic / n_toxic > 10 * clean / n_clean)


def telling_rows(rows: DataFrame) -> DataFrame:
    """Training rows with only the features that `fit` uses, a small part of all.

    Executors count in how many texts each feature occurs, so the features of
    the texts never come together in one place.
    """
    rows = cut_lineage(rows)
    texts = {r["label"]: float(r["count"]) for r in rows.groupBy("label").count().collect()}
    if len(texts) < 2:
        return rows.limit(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, WEIGHTS), np.int64)
        for batch in batches:
            for features, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found[label][np.frombuffer(features.as_buffer(), np.int32)] += 1  # a text has each feature once
        there = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (there, *found[:, there])], ["feature", "clean", "toxic"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = (batch.column(i).to_numpy() for i in (1, 2))
            yield batch.select(["feature"]).filter(pa.array(telling(toxic, clean, texts[1], texts[0])))

    counts = rows.select("features", "label").mapInArrow(count, "feature long, clean long, toxic long") \
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    chosen = np.zeros(WEIGHTS, bool)
    chosen[[r[0] for r in counts.mapInArrow(choose, "feature long").collect()]] = True
    shared = rows.sparkSession.sparkContext.broadcast(chosen)

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept(features: bytes | None) -> bytes | None:
            ids = np.frombuffer(features or b"", np.int32)
            return None if features is None else ids[shared.value[ids]].tobytes()

        for batch in batches:
            parts = [pa.array([kept(x) for x in batch.column(i).to_pylist()], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*parts, batch.column(2)], ["features", "swapped", "label"])

    return rows.mapInArrow(narrow, rows.schema)


def fit(rows: list[tuple[bytes, bytes | None, int]], penalty: float = 10.0,
        steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias by projected gradient descent on the regularised logistic loss.

    Only features that are clearly more frequent in toxic texts take part.
    Without labels of both kinds nothing can be learnt and every score is below 0.5.
    """
    weights = np.zeros(WEIGHTS, np.float32)
    label = np.array([r[2] for r in rows], np.float64)
    if not label.any() or label.all():
        return weights, -1.0
    sets = [np.frombuffer(r[0], np.int32) for r in rows]
    toxic, clean = np.zeros(WEIGHTS, np.int64), np.zeros(WEIGHTS, np.int64)
    for s, kind in zip(sets, label):
        (toxic if kind else clean)[s] += 1  # a text has each feature once
    n_toxic, n_clean = label.sum(), (1 - label).sum()
    chosen = np.flatnonzero(telling(toxic, clean, n_toxic, n_clean))
    if not len(chosen):
        return weights, -1.0
    column = np.full(WEIGHTS, -1)
    column[chosen] = np.arange(len(chosen))

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x[x >= 0] for x in (column[s] for s in sets)]
        return np.repeat(np.arange(len(sets)), [len(x) for x in ids]), np.concatenate([np.zeros(0, np.int64), *ids])

    row, col = entries(sets)
    pairs = [(s, np.frombuffer(r[1], np.int32)) for s, r in zip(sets, rows) if r[1] is not None]
    (row_a, col_a), (row_b, col_b) = entries([p[0] for p in pairs]), entries([p[1] for p in pairs])
    w, bias = np.zeros(len(chosen)), -2.0
    each = np.where(label == 1, 0.5 / n_toxic, 0.5 / n_clean)
    square_w, square_b = np.full(len(w), 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(row, w[col], len(rows)) + bias
        slope = each * (1 / (1 + np.exp(-z)) - label)
        g = np.bincount(col, slope[row], len(w)) + 1e-5 * w
        if pairs:
            change = np.bincount(row_a, w[col_a], len(pairs)) - np.bincount(row_b, w[col_b], len(pairs))
            change = change * (2 * penalty / len(pairs))  # whole numbers if no pair has a telling feature
            g += np.bincount(col_a, change[row_a], len(w)) - np.bincount(col_b, change[row_b], len(w))
        square_w += g * g
        square_b += slope.sum() ** 2
        w = np.maximum(w - 0.5 * g / np.sqrt(square_w), 0)
        bias -= 0.5 * slope.sum() / np.sqrt(square_b)
    weights[chosen] = w
    return weights, float(min(bias, -1.0))


def train(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> tuple[np.ndarray, float]:
    """Fit on documents with a label in `toxic`; `use` restricts the rows by doc_id.

    A bounded sample is read: the TRAINING_TEXTS documents of each label
    whose ids hash lowest. Rows with a null id, text or label are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label")) \
        .filter("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    if use is not None:
        known = known.filter(use)
    order = F.xxhash64("doc_id")
    sample = [known.filter(F.col("label") == k).orderBy(order, "doc_id").limit(TRAINING_TEXTS) for k in (0, 1)]
    # At most twice TRAINING_TEXTS ids, so every task can hold them.
    chosen = F.broadcast(sample[0].unionByName(sample[1]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .filter("text is not null").join(chosen, "doc_id").select("text", "label")
    return fit([tuple(r) for r in telling_rows(training_rows(texts)).collect()])


def scored(docs: DataFrame, model: tuple[np.ndarray, float], column: str = "score") -> DataFrame:
    """The rows of `docs`, all columns unchanged, with a score from 0 to 1 in a new last column.

    Only `text` is read for the score. Null and empty texts get the score of a
    text without evidence, below 0.5; equal texts get equal scores.
    """
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")
    schema = docs.withColumn(column, F.lit(0.0)).schema

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            z = np.full(batch.num_rows, bias)
            for i, j, part, at in pieces(*utf8_column(batch.column(place))):
                index, text = features(part, at)
                telling = weights[index] > 0
                found = np.unique(text[telling] * WEIGHTS + index[telling])
                z[i:j] += np.bincount(found // WEIGHTS, weights[found % WEIGHTS], j - i)
            score = pa.array(1 / (1 + np.exp(-z)))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], schema=pa.schema(
                [*batch.schema, pa.field(column, pa.float64(), False)]))

    return docs.mapInArrow(step, schema)
