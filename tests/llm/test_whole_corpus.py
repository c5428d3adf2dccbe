"""Line removal, ranked search and the manifest against brute force, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from framewise.llm import lexical_search, merkle, repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns named like those that the operators make.
DOCUMENT = "doc_id long, text string, source string, place int, version string, part string, n_terms int, pos int, words string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = "apple Berry cedar DATE elm fig grape hazel iris juniper ÄHRE über 日本 42".split()
    common = [" ".join(rng.choice(words) for _ in range(12)) for _ in range(6)]
    texts: list[str | None] = [None, "", "\n", " \t", "short", "ß" * 40, "\n\n" + "x" * 39 + "\n", "one\x1ctwo"]
    for i in range(60):
        lines = [rng.choice(common) for _ in range(rng.randrange(4))]
        lines += [" ".join(rng.choice(words) for _ in range(rng.randrange(14))) for _ in range(3)]
        rng.shuffle(lines)
        texts.append("\n".join(f"  {line.upper()}\r" if i % 3 == 0 else line for line in lines))
    # A text of several bitmap words whose lines all stand elsewhere too, far apart.
    texts += ["\n".join([common[0]] + ["-"] * 200 + [common[1]] * 3), "\n".join([common[2]] * 150), "ß" * 40]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(3 * (len(texts) - i) % 101, t) for i, t in enumerate(texts)]
    # The same row twice, and another text under an id that exists.
    return rows + [rows[20], (rows[21][0], texts[30])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 4}", None, None, None, None, None, None)
                                  for i, t in rows], DOCUMENT).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- repeated lines -----------------------------------------------------------

def without_repeated_lines(rows: list[tuple]) -> list[tuple]:
    key = [[line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")] for _, t in rows]
    held = defaultdict(set)
    for (i, _), keys in zip(rows, key):
        for k in keys:
            held[k].add(i)
    out = []
    for (i, t), keys in zip(rows, key):
        lines = (t or "").split("\n")
        kept = [line for line, k in zip(lines, keys) if len(k) < 40 or len(held[k]) < 5 or max(held[k]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("group", [4096, 3])
def test_lines_of_many_documents_stay_in_the_last(docs, rows, group, monkeypatch):
    monkeypatch.setattr(repeated_lines, "GROUP", group)
    bitmaps = repeated_lines.keep_bitmaps(docs)
    got = sorted(map(tuple, repeated_lines.kept_lines(docs, bitmaps).collect()))
    assert got == without_repeated_lines(rows)
    assert any(dropped for _, _, dropped, _ in got)


def test_bitmaps_skip_words_whose_lines_all_stay(spark):
    line = "a line of more than forty characters in many documents"
    docs = spark.createDataFrame([(i, "\n".join(["-"] * 130 + [line])) for i in range(5)], "doc_id long, text string")
    found = {r["doc_id"]: r["keep"] for r in repeated_lines.keep_bitmaps(docs).collect()}
    assert sorted(found) == [0, 1, 2, 3]
    assert [(e["gap"], e["bits"]) for e in found[0]] == [(2, ~(1 << 2))]


def test_rows_without_an_id_keep_their_lines(spark):
    line = "a line of more than forty characters in many documents"
    docs = spark.createDataFrame([(None, line)] * 3 + [(i, line) for i in range(5)], "doc_id long, text string")
    kept = repeated_lines.kept_lines(docs, repeated_lines.keep_bitmaps(docs))
    assert sorted((r["doc_id"] is None, r["text"]) for r in kept.collect()) == [(False, "")] * 4 + [(False, line)] + [(True, line)] * 3


# --- ranked search --------------------------------------------------------------

def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    docs = [(i, Counter(terms(t))) for i, t in rows if terms(t)]
    total = sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, count in docs:
            m = 75 + 25 * sum(count.values()) * len(docs) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text)), i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out)


ITEMS = [("a", "apple BERRY 42 42 unknown"), ("b", "über, Ähre; ähre!"), ("c", None), ("d", ""), ("e", "nowhere"),
         ("f", "日本 grape hazel"), ("g", "apple berry cedar date elm fig grape hazel iris juniper")]


@pytest.mark.parametrize("queries_at_once, documents_of_a_tree", [(512, 8192), (2, 20)])
def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, queries_at_once, documents_of_a_tree):
    monkeypatch.setattr(lexical_search, "QUERIES", queries_at_once)
    monkeypatch.setattr(lexical_search, "TREE", documents_of_a_tree)
    monkeypatch.setattr(lexical_search, "LEAF", 2)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id string, text string")
    for k in (1, 7):
        assert sorted(map(tuple, lexical_search.search(docs, items, k).collect())) == ranked(rows, ITEMS, k)


def test_trees_skip_documents_that_cannot_enter():
    """Half of the documents hold other terms than the query; most of their leaves are never opened."""
    import numpy as np

    rng, n, size = np.random.default_rng(1), 2000, 40
    terms = np.sort(np.array([rng.choice(20, 8, replace=False) + 20 * (i % 2) for i in range(n)]), axis=1)
    docs = lexical_search.Vectors(np.arange(n), np.full(n, 8), terms.reshape(-1), rng.integers(1, 10 ** 6, n * 8))
    tree = lexical_search._tree(docs, size)
    query = np.zeros(size, np.int64)
    query[:4] = 1000, 2000, 3000, 10
    length = np.sqrt(np.add.reduceat(query.astype(float) ** 2, np.arange(0, size, lexical_search.WIDTH)))
    opened = []

    class Leaf(dict):
        def __getitem__(self, node):
            opened.append(node)
            return super().__getitem__(node)

    best = lexical_search.Best(5)
    lexical_search._visit(tree._replace(leaves=Leaf(tree.leaves)), (tree.centres @ query + tree.radii @ length) * (1 + 1e-9) + 1,
                          query, best)
    scores = docs.times(query)
    assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:5]
    assert len(opened) < len(tree.leaves) * 0.6


# --- manifest ---------------------------------------------------------------------

def proven(leaves: list[tuple]) -> list[tuple]:
    """Rows (group, id, digest, claimed) with the tree built and walked by hand."""
    groups = defaultdict(list)
    for row in sorted(leaves, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups[row[0]].append(row)

    def levels(nodes: list[str]) -> list[list[str]]:
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([sha("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
        return out

    def walk(tree: list[list[str]], i: int, digest: str, siblings: list[str]) -> str:
        for nodes in tree[:-1]:
            left, right = nodes[i - i % 3:i], nodes[i + 1:i - i % 3 + 3]
            siblings += left + right
            digest, i = sha("".join(left + [digest] + right)), i // 3
        return digest

    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in groups[g]]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    out = []
    for g, name in enumerate(names):
        for i, (_, key, leaf, claimed) in enumerate(groups[name]):
            siblings: list[str] = []
            folded = walk(top, g, walk(trees[name], i, claimed, siblings), siblings)
            out.append((key, leaf, trees[name][-1][0], top[-1][0], sha("".join(siblings)), folded, folded == top[-1][0]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [7, 1, 2])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SIZE", 3 ** levels)
    rng = random.Random(5)
    sizes = {None: 4, "": 1, "a": 50, "B": 3, "é": 10, "z": 9, "lone": 1, "y": 2}
    leaves = [(g, rng.randrange(40) or None, sha(f"{g}{i}"), sha(f"{g}{i}") if i % 3 else sha("changed"))
              for g, n in sizes.items() for i in range(n)]
    leaves.append(leaves[7])
    rows = spark.createDataFrame(leaves, "group string, id long, digest string, claimed string").repartition(3)
    assert sorted(map(tuple, merkle.proofs(rows).collect()), key=repr) == proven(leaves)


def test_row_digest_tells_null_from_empty_and_cuts_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, ""), ("", None), ("é", "-")], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha(x) for x in ("1:a2:bc", "2:ab1:c", "-0:", "0:-", "2:é1:-")]


def test_single_row_is_its_own_root(spark):
    row = merkle.proofs(spark.createDataFrame([("g", 1, "aa", "ab")], "group string, id long, digest string, claimed string")).first()
    assert row["root"] == row["subroot"] == "aa" and row["folded_root"] == "ab" and not row["verified"]


def test_empty_tables_give_empty_results(spark, docs, nothing):
    assert repeated_lines.keep_bitmaps(nothing).isEmpty()
    assert repeated_lines.kept_lines(nothing, repeated_lines.keep_bitmaps(nothing)).isEmpty()
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert lexical_search.search(nothing, items, 3).isEmpty()
    assert lexical_search.search(docs, items.limit(0), 3).isEmpty()
    leaves = nothing.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), F.lit("").alias("digest"),
                            F.lit("").alias("claimed"))
    assert merkle.proofs(leaves).isEmpty()
