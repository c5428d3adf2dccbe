"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Prefix filter: if two sets share at least three quarters of their union, then
in any order of all shingles, common to all sets, they share one of their
first ``n // 4 + 1`` shingles. Documents with the same size and the same prefix
form one group: as far as this filter can tell they are alike, so groups are
indexed and paired, and only then expanded to their members. Members with equal
sets form a class and are compared as one.

Steps:

1. order shingles: rare ones by their hash, the most frequent ones last, by
   frequency. The order only saves work, results do not depend on it;
2. reduce each text to its set, and give it its class and its group;
3. bring groups together that share a prefix shingle. Groups that have too few of
   them in common for their sizes can't hold similar members;
4. compare members with those of the smallest group there and, in further turns,
   with random ones of another component. A large family of near copies is
   linked by these comparisons, without forming all its pairs;
5. expand all remaining pairs of groups and compare their members, unless they
   are connected already. After this step no link between components is left out.
   Pairs meet only at those shingles that are left once each of them has had its
   chance to share the most common ones;
6. follow links to the smallest document id.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.common import buckets, documents
from framewise.llm.hashing import U64, mix, pieces, shingle_hashes, utf8_column, word_hashes
from framewise.session import bounded_batches
from framewise.operators.linking import components
from framewise.sources.tables import saved as table

WORDS = 5
# Documents link from this similarity on, in hundredths.
PERCENT = 75
# At most so many frequent shingles are moved to the end of the order.
FREQUENT = 1 << 19
# Others that a class is compared with, in each turn, before its remaining pairs.
LEADERS = 3
# Turns in which members of different components are compared with random others.
TURNS = 3
# Cells of the bitmap that bounds what two sets can have in common.
CELLS = 2048
# Bits of the bitmap that tells which documents a pass over the texts is for.
WANTED = 1 << 24
# Marks the tokens that stand for a whole group; shingles are cut to 40 bits.
OWN = 1 << 62
# Members of a frequent shingle that are brought together in one group.
GROUP = 4096


def _sets(data: np.ndarray, offsets: np.ndarray,
          order=None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles sorted within each text, first positions, set sizes and set hashes."""
    words, first = word_hashes(data, offsets)
    hashes, text = shingle_hashes(words, first, WORDS)
    rank = hashes if order is None else order(hashes)
    by = np.lexsort((rank, text))
    hashes, text = hashes[by], text[by]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    begin = np.searchsorted(text, np.arange(len(offsets)))
    size = np.diff(begin)
    return hashes, begin, size, _range_hash(hashes, begin[:-1], size, size)


def _range_hash(hashes: np.ndarray, begin: np.ndarray, length: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the set of `length` shingles from each position on, together with the size of the whole set."""
    total = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[begin + length] - total[begin] + size.astype(U64)).view(np.int64)


def _prefix_length(size: np.ndarray) -> np.ndarray:
    return np.where(size > 0, size - -(-PERCENT * size // 100) + 1, 0)


class Order:
    """The order of all shingles: rare ones by hash, then the frequent ones `keys` by their `counts`."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> U64(44)] = True

    def known(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of frequent shingles in `h`, and their counts."""
        at = np.flatnonzero(self.maybe[h >> U64(44)])
        if not len(self.keys):
            return at[:0], self.counts
        place = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
        same = self.keys[place] == h[at]
        return at[same], self.counts[place[same]]

    def __call__(self, h: np.ndarray) -> np.ndarray:
        rank = h >> U64(1)
        at, count = self.known(h)
        rank[at] = (U64(1) << U64(63)) + (count.astype(U64) << U64(31)) + (h[at] >> U64(33))
        return rank


def shingle_sets(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Per row its text's hash, the size of its set of shingles, its class and group, and the cells its shingles fall into.

    The class is a hash of the set, the group one of its prefix and size. A
    document without words has size 0 and neither.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = Order(*frequent.value)
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            for i, j, part, at in pieces(data, offsets):
                shingles, begin, size, ident = _sets(part, at, order)
                group = _range_hash(shingles, begin[:-1], _prefix_length(size), size)
                cells = np.zeros((len(size), CELLS), bool)
                cells[np.repeat(np.arange(len(size)), size), (shingles % U64(CELLS)).astype(np.int64)] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(2).slice(i, j - i), pa.array(size.astype(np.int64)),
                     pa.array(ident, mask=size == 0),
                     pa.array(group, mask=size == 0),
                     pa.FixedSizeListArray.from_arrays(np.packbits(cells, axis=1).reshape(-1).view(np.int64), CELLS // 64)
                     .cast(pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "class", "group", "cells"])

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        step, "doc_id long, text_hash long, n_shingles long, class long, group long, cells array<long>")


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, in ascending order, and their document counts.

    Only shingles that a batch sees in two documents or more are counted.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            found = [_sets(part, at)[0] for _, _, part, at in pieces(data, offsets)]
            if found:
                found = np.sort(np.concatenate(found))
                cut = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else found
                count = np.diff(np.r_[cut, len(found)])
                more = count > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[cut[more].astype(np.int64)].view(np.int64)),
                     pa.array(count[more].astype(np.int64))], ["shingle", "n"])

    top = docs.mapInArrow(step, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .filter("n >= 32").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    keys = top["shingle"].to_numpy(np.int64).view(np.uint64)
    by = np.argsort(keys)
    return keys[by], top["n"].to_numpy(np.int64)[by]


def _prefix_index(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Groups that share a prefix shingle: rows (token, group, lead), `lead` being the smallest group of a part.

    A frequent shingle is dealt over several parts, so none outgrows a task.
    Only such a shingle may come with a single group, as others can be in its
    other parts.
    """
    n_buckets = buckets(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = Order(*frequent.value)
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            tokens, groups = [], []
            for _, _, part, at in pieces(data, offsets):
                h, begin, size, _ = _sets(part, at, order)
                length = _prefix_length(size)
                group = _range_hash(h, begin[:-1], length, size)
                # Documents of one group have the same tokens.
                first = np.zeros(len(size), bool)
                first[np.unique(group, return_index=True)[1]] = True
                length = np.where(first, length, 0)
                text = np.repeat(np.arange(len(size)), length)
                place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                tokens.append(h[begin[text] + place])
                groups.append(group[text])
            token = np.concatenate(tokens) if tokens else np.zeros(0, U64)
            ident = np.concatenate(groups) if groups else np.zeros(0, np.int64)
            share = np.zeros(len(token), np.int64)
            at, count = order.known(token)
            # Parts of a shingle that is dealt over several are numbered from 1; 0 stands for undivided ones.
            n_parts = np.minimum(count // GROUP + 1, (1 << 16) - 1)
            share[at] = np.where(n_parts > 1, mix(ident[at].view(np.uint64)) % n_parts.astype(U64) + U64(1), U64(0)).astype(np.int64)
            bucket = (mix(token + share.astype(U64)) % U64(n_buckets)).astype(np.int64)
            by = np.lexsort((token, bucket))
            token, ident, share, bucket = token[by], ident[by], share[by], bucket[by]
            edge = np.searchsorted(bucket, np.arange(n_buckets + 1))
            full = np.flatnonzero(np.diff(edge))
            cut = [slice(edge[b], edge[b + 1]) for b in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), pa.array([(token[c] >> U64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for c in cut], pa.binary()),
                 pa.array([share[c].astype("<u2").tobytes() for c in cut], pa.binary()),
                 pa.array([ident[c].tobytes() for c in cut], pa.binary())],
                ["bucket", "token", "share", "group"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        raw = np.frombuffer(b"".join(rows["token"]), np.uint8).reshape(-1, 5)
        token = np.zeros((len(raw), 8), np.uint8)
        token[:, :5] = raw
        token = token.view("<u8")[:, 0].astype(np.int64)
        share = np.frombuffer(b"".join(rows["share"]), "<u2").astype(np.int64)
        ident = np.frombuffer(b"".join(rows["group"]), np.int64)
        token = token + (share << 40)
        by = np.argsort(token, kind="stable")
        token, ident = token[by], ident[by]
        low = np.int64((1 << 40) - 1)
        same = token[1:] == token[:-1]
        keep = np.r_[same, False] | np.r_[False, same] | (token > low)
        token, ident = token[keep], ident[keep]
        by = np.lexsort((ident, token))
        token, ident = token[by], ident[by]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (ident[1:] != ident[:-1])
        token, ident = token[new], ident[new]
        cut = np.flatnonzero(np.r_[True, token[1:] != token[:-1]]) if len(token) else np.zeros(0, np.int64)
        group = np.diff(np.r_[cut, len(token)])
        lead, several = np.repeat(ident[cut], group), np.repeat(group, group) > 1
        several |= token > low  # a part may hold one member of a frequent shingle
        return pd.DataFrame({"token": token & low, "group": ident, "lead": lead})[several]

    return docs.mapInArrow(step, "bucket long, token binary, share binary, group binary") \
        .groupBy("bucket").applyInPandas(gather, "token long, group long, lead long")


def _least_in_common(n: Column, m: Column) -> Column:
    """How many shingles the prefixes of sets of n and m shingles share at least if the sets are similar enough.

    Of all that two sets have in common, only what lies behind the prefix of
    the one whose prefix ends first can be missing from their prefixes.
    """
    behind = F.ceil(F.greatest(n, m) * PERCENT / 100) - 1
    return F.ceil((n + m) * PERCENT / (100 + PERCENT)) - behind


def _filled(cells: Column, words: int) -> Column:
    """Number of bits set in an array of so many longs."""
    return reduce(add, (F.bit_count(cells[k]) for k in range(words)))


def _can_link(x: str, y: str, words: int) -> Column:
    """Whether two sets can be similar enough by their sizes and cells.

    Each cell that only one of two sets fills holds a shingle that the other
    one lacks, which bounds what they have in common. `spare` is the number of
    shingles of a set beyond its filled cells.
    """
    both = reduce(add, (F.bit_count(F.col(f"{x}.cells")[k].bitwiseAND(F.col(f"{y}.cells")[k])) for k in range(words)))
    common = both + F.least(f"{x}.spare", f"{y}.spare")
    return common * (100 + PERCENT) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * PERCENT


def _sets_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The shingles of the given classes (class, doc_id): rows (class, shingles).

    A bitmap of fixed size tells each task which documents are asked for, so
    neither texts nor other sets are shuffled. It may let a few more through.
    """
    place = F.pmod(F.col("doc_id"), F.lit(WANTED))
    words = classes.select((place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, cast(pmod(doc_id, 64) as int))")
                           .alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(WANTED // 64, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            cell = batch.column(0).fill_null(0).to_numpy() % WANTED
            batch = batch.filter(pa.array((shared.value[cell // 64] >> (cell % 64)) & 1 == 1))
            for _, _, part, at in pieces(*utf8_column(batch.column(1))):
                h, begin, size, ident = _sets(part, at)
                for k in np.flatnonzero(size > 0).tolist():
                    found.setdefault(int(ident[k]), h[begin[k]:begin[k + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                                             ["class", "shingles"])

    return docs.mapInArrow(step, "class long, shingles binary").dropDuplicates(["class"])


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of classes whose sets are similar enough."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = table(pairs.join(classes.alias("x"), F.col("a") == F.col("x.class"))
                  .join(classes.alias("y"), F.col("b") == F.col("y.class"))
                  .filter(_can_link("x", "y", CELLS // 64)).select("a", "b"), "possible-pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(
        classes.select("class", F.coalesce("doc_id", F.lit(0)).alias("doc_id")), "class")
    sets = table(_sets_of(docs, asked), "class-sets")
    return table(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
                 .mapInArrow(step, "a long, b long"), "links")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every class, (class, root), after further links (a, b) between classes.

    Links are first reduced to pairs of components, so many links between two
    of them count once.
    """
    between = links.join(roots.toDF("a", "x"), "a").join(roots.toDF("b", "y"), "b").filter("x <> y") \
        .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    lower = components(between).toDF("root", "lower")
    return table(roots.join(lower, "root", "left").select("class", F.coalesce("lower", "root").alias("root")), "roots")


def _merged_tokens(members: DataFrame) -> DataFrame:
    """The rows (token, class) with one token for all that have the same classes; `weight` is their number.

    All shingles of a passage mostly occur in the same documents, which thus meet once, not at each shingle.
    """
    tokens = members.groupBy("token").agg(F.count("*").alias("members"), *[
        F.bit_xor(F.xxhash64("class", F.lit(k))).alias(f"same{k}") for k in (0, 1)]).filter("members > 1")
    kept = tokens.groupBy("members", "same0", "same1", F.col("token").bitwiseAND(OWN).alias("own")) \
        .agg(F.min("token").alias("token"), F.count("*").alias("weight"))
    return table(members.join(kept.select("token", "weight"), "token"), "token-members")


def _open_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups whose classes lie in several components so far: rows (token, class, weight, root, members)."""
    labelled = groups.join(roots, "class")
    mixed = labelled.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                              F.count("*").alias("members")).filter("low < high").select("token", "members")
    return table(labelled.join(mixed, "token"), "open-groups")


def _labelled(docs: DataFrame) -> DataFrame:
    """Each row with its component, and whether it is the one that stands for it.

    Rows (doc_id, text_hash, n_shingles, component_id, first).
    """
    bounded_batches(docs.sparkSession)
    docs = documents(docs)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs))
    sized = table(shingle_sets(docs, frequent), "shingle-sets")
    classes = table(sized.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("group").alias("group"),
        F.first("cells").alias("cells"))
        .withColumn("spare", F.col("n") - _filled(F.col("cells"), CELLS // 64)), "classes")
    index = table(_prefix_index(docs, frequent), "prefix-index")
    groups = table(classes.groupBy("group").agg(F.min("class").alias("class"), F.first("n").alias("n"),
                                                F.count("*").alias("members")), "groups")

    # A part's smallest group stands for the part; the parts of a token meet through theirs.
    token = Window.partitionBy("token")
    heads = index.select("token", "lead").distinct().withColumn("first", F.min("lead").over(token))
    first = index.select(F.col("group").alias("a"), F.col("lead").alias("b")) \
        .unionByName(heads.select(F.col("lead").alias("a"), F.col("first").alias("b"))) \
        .filter("a <> b").groupBy("a", "b").count()
    turn = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    # Groups meet at some of their common tokens only, hence twice the count.
    best = first.join(groups.select(F.col("group").alias("a"), F.col("class").alias("x"), "n"), "a") \
        .join(groups.select(F.col("group").alias("b"), F.col("class").alias("y"), F.col("n").alias("m")), "b") \
        .filter(F.col("count") * 2 >= _least_in_common(F.col("n"), F.col("m"))) \
        .withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= LEADERS).select(F.col("x").alias("a"), F.col("y").alias("b"))
    several = groups.filter("members > 1").select("group", F.col("class").alias("b"))
    within = classes.join(several, "group").select(F.col("class").alias("a"), "b", "group")
    best = best.unionByName(within.filter("a <> b").select("a", "b"))
    # The members of groups, by token; a group of several members is a token of its own, which they share entirely.
    groups = _merged_tokens(
        index.select("token", "group").join(classes.select("group", "class"), "group").select("token", "class")
        .unionByName(within.select(F.col("group").bitwiseOR(OWN).alias("token"), F.col("a").alias("class"))))
    roots = _merged(classes.select("class", F.col("class").alias("root")), _verified(best, classes, docs))
    for again in range(TURNS):
        open_ = _open_groups(groups, roots)
        lead = open_.groupBy("token").agg(*[
            F.min_by(F.struct("class", "root"), F.xxhash64("class", F.lit(LEADERS * again + k))).alias(f"lead{k}")
            for k in range(LEADERS)])
        others = open_.join(lead, "token").select(
            F.col("class").alias("a"), "root", "weight", F.explode(F.array(*[f"lead{k}" for k in range(LEADERS)])).alias("lead")) \
            .filter("root <> lead.root").groupBy("a", F.col("lead.class").alias("b")).agg(F.sum("weight").alias("count")) \
            .withColumn("n", F.row_number().over(turn)).filter(F.col("n") <= LEADERS).select("a", "b")
        roots = _merged(roots, _verified(others, classes, docs))
    open_ = _open_groups(groups, roots)
    # Half as many cells travel with the groups, so that hardly any pair that can't link leaves the join.
    half = CELLS // 128
    cells = F.array(*[F.col("cells")[k].bitwiseOR(F.col("cells")[k + half]) for k in range(half)])
    open_ = open_.join(classes.select("class", "n", cells.alias("cells")), "class") \
        .withColumn("spare", F.col("n") - _filled(F.col("cells"), half))
    # Of k shingles that two prefixes share, the last one has at least k - 1 others before it in both, in any common
    # order. With the most common shingles first, texts that share nothing but those don't meet at all.
    common_first = Window.partitionBy("class").orderBy(F.desc("members"), "token")
    open_ = open_.withColumn("place", F.when(F.col("token").bitwiseAND(OWN) != 0, F.col("n"))
                             .otherwise(F.sum("weight").over(common_first))) \
        .withColumn("before", F.lag(F.struct("token", "place")).over(common_first))
    least = _least_in_common(F.col("x.n"), F.col("y.n"))
    # Texts that also share the token before, and may meet there, needn't meet again.
    met = (F.col("x.before.token") == F.col("y.before.token")) & (F.least("x.before.place", "y.before.place") >= least)
    rest = open_.alias("x").join(open_.alias("y"), (F.col("x.token") == F.col("y.token"))
                                 & (F.col("x.root") < F.col("y.root"))
                                 & (F.least("x.place", "y.place") >= least) & ~F.coalesce(met, F.lit(False))
                                 & _can_link("x", "y", half)) \
        .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    members = classes.select("class", "doc_id").join(_merged(roots, _verified(rest, classes, docs)), "class")
    lowest = members.filter("doc_id is not null").groupBy("root").agg(F.min(F.struct("doc_id", "class")).alias("lowest"))
    named = members.join(lowest, "root").select("class", F.col("lowest.doc_id").alias("component_id"),
                                                (F.col("class") == F.col("lowest.class")).alias("lowest"))
    component = F.coalesce("component_id", "doc_id")
    return sized.join(named, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        (F.coalesce("lowest", F.lit(True)) & (component == F.col("doc_id"))).alias("first"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document under exact shingle similarity.

    Returns doc_id, n_shingles (distinct shingles; 0 without words) and
    component_id, the smallest doc_id that links reach, the document's own
    included. Two documents link when their sets share at least 75% of their
    union. Null and empty texts have no shingles and link with nothing; a text
    of one to four words has its whole sequence as one shingle. Repeated rows
    give equal rows; an empty table gives an empty result. Other columns are
    not read.
    """
    return _labelled(docs).select("doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns unchanged, less all but one document of each component of near duplicates.

    The document with the smallest id stays. Rows are told apart by id and
    text, so of two texts under one id only the near duplicate goes. Rows
    without an id or without words stay, and so do repeated rows of a document
    that stays. An empty table gives an empty result.
    """
    others = _labelled(docs).filter("not first").select("doc_id", "text_hash").distinct().alias("other")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    return docs.alias("row").join(others, (F.col("row.doc_id").cast("long") == F.col("other.doc_id"))
                                  & (F.xxhash64(text) == F.col("other.text_hash")), "left_anti")
