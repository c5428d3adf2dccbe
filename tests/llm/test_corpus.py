"""Corpus operators against brute force, round trips and held-out accuracy, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framewise.llm import (
    byte_bpe, decontamination, hamming_search, hashing, html_text, jaccard_join, jump_hash, quality, repeated_text, token_files,
    toxicity,
)
from framewise.sources.tables import saved

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ra ne so ti pu".split()]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, class string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Families of near copies, exact copies, shared passages, and odd texts."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "One TWO three", "é" * 40, "x" * 300, "日本 語" * 60]
    shared = sentence(rng, 30)
    for _ in range(6):
        base = sentence(rng, 60).split()
        texts += [" ".join(base)] * 3
        for changes in (1, 1, 2, 3):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(60)] = "changed"
            texts.append(" ".join(near))
    texts += [f"{sentence(rng, 20)}\n{shared}. {sentence(rng, 20)}" for _ in range(8)]
    texts.append(sentence(rng, 30_000))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Ids run against the row order; other columns clash with names the operators use, and hold nulls."""
    texts = made_up_texts()
    rows = [(2 * (len(texts) - i), t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def shingles(own: list[str]) -> Counter:
    return Counter(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else Counter()


def test_groups_are_found_in_letters_that_only_differ_in_case():
    assert toxicity._swapped("a chrıstian, two MUSLİMS and a muſlim") == "a jewish, two christians and a christian"


def test_stray_quotes_in_tags_cost_no_text():
    """Made-up markup with a quote too many, an apostrophe in a bare value, and `>` in a quoted one."""
    page = """<body><p title="x"">First.</p><p data-x=don't>Second.</p><p title = 'a>b'>Third.</p><p title="open>Fourth.</p></body>"""

    def texts(node) -> str:
        return "".join(c if isinstance(c, str) else texts(c) for c in node.children)

    assert texts(html_text.parse(page)) == "First.Second.Third.Fourth."


def test_members_of_one_group_are_compared_by_their_sets(spark):
    """Pairs of texts with the same rare words and different, frequent endings: only the shorter endings leave enough in common."""
    middle, texts = [f"m{i}" for i in range(20)], []
    for k in range(160):
        pair, length, side = k // 2, 6 + k % 4 // 2, k % 2
        texts.append(" ".join([f"r{pair}.{i}" for i in range(20)] + middle + [f"e{length}.{side}.{i}" for i in range(length)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent = spark.sparkContext.broadcast(jaccard_join._frequent(docs))
    groups = jaccard_join.shingle_sets(docs, frequent).groupBy("group").agg(F.count_distinct("class").alias("n"))
    assert groups.filter("n > 1").count() == 80
    want = {i: i - i % 2 if i % 4 < 2 else i for i in range(160)}
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == want


def test_part_ids_stay_bounded(monkeypatch):
    """However many distinct parts come, the encoder sees few at a time and little is remembered."""
    from framewise.llm import parts

    for name, value in (("REMEMBERED", 50), ("TOGETHER", 20), ("SLICE", 7)):
        monkeypatch.setattr(parts, name, value)
    seen = []

    def encode(new: list[int]) -> tuple[np.ndarray, np.ndarray]:
        seen.append(len(new))
        lengths = np.array([p % 3 for p in new])
        return np.repeat(new, lengths), lengths

    ids = parts.PartIds(encode)
    rng = random.Random(1)
    for _ in range(20):
        texts = [[rng.randrange(10_000) for _ in range(rng.randrange(15))] for _ in range(30)]
        flat, counts = ids(texts)
        assert flat.tolist() == [p for t in texts for p in t for _ in range(p % 3)]
        assert counts.tolist() == [sum(p % 3 for p in t) for t in texts]
        assert len(ids.code) < 50 + 2 * 35
    assert max(seen) == 7


def test_no_codes_have_no_neighbours(spark):
    codes = spark.createDataFrame([(1, 5), (2, 4)], "id long, code long")
    assert hamming_search.nearest(codes.limit(0), codes, 3).isEmpty()
    assert hamming_search.nearest(codes, codes.limit(0), 3).isEmpty()


def test_near_duplicates_equal_brute_force(docs, nothing):
    sets = {i: set(shingles(words(t))) for i, t in texts_of(docs).items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_one_document_of_each_family_stays(spark, nothing):
    rng = random.Random(11)
    first, other, alone = sentence(rng, 60), sentence(rng, 60), sentence(rng, 60)
    rows = [(1, first), (5, first + " more"), (5, other), (5, other), (7, alone), (8, other.upper()), (None, first), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, text_hash string")
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(1, first), (5, other), (5, other), (7, alone), (None, first), (9, None), (9, "")], key=repr)
    assert jaccard_join.without_near_duplicates(nothing).isEmpty()


def test_near_copy_of_a_heavily_copied_text(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 8)
    rng = random.Random(11)
    rows, want = [], {}
    for family in range(0, 600, 100):
        base = sentence(rng, 60).split()
        rows += [(family + i, " ".join(base)) for i in range(50)]
        rows.append((family + 50, " ".join([*base[:30], "changed", *base[31:]])))
        want |= {family + i: family for i in range(51)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == want


def kept_by_brute_force(texts: dict[int, str]) -> dict[int, bytes]:
    seen, want = {}, {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {b for k, w in enumerate(windows) if seen.get(w, i) < i for b in range(k, k + 50)}
        for w in windows:
            seen.setdefault(w, i)
        want[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return want


def test_repeated_text_equals_brute_force(docs, nothing):
    rows = repeated_text.repeated_text(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == kept_by_brute_force(texts_of(docs))
    assert all(r.n_bytes - len(r.kept) == sum(r.ends) - sum(r.starts) for r in rows)
    for r in repeated_text.repeated_text(docs, whole_characters=True).collect():
        bytes(r.kept).decode()
    assert repeated_text.repeated_text(nothing).count() == 0


def test_passage_twice_in_a_later_document(spark):
    rng = random.Random(12)
    texts = {}
    for i in range(0, 40, 2):
        passage, before, after = sentence(rng, 16), sentence(rng, 12), sentence(rng, 12)
        texts[i] = passage
        texts[i + 1] = f"{before} {passage} {after} / {sentence(rng, 20)} / {before} {passage} {after}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.repeated_text(docs).collect()}
    assert got == kept_by_brute_force(texts)


def test_stage_keeps_rows_without_id_and_repeated_ids(spark):
    rng = random.Random(13)
    passage = sentence(rng, 20)
    rows = [(1, passage, "a"), (2, sentence(rng, 9), "b"), (2, sentence(rng, 9), None), (2, None, "c"),
            (None, sentence(rng, 9), "d"), (None, f"{passage}é", "e"), (3, passage, "f")]
    docs = spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows],
                                 "doc_id long, text string, source string, n_chars long")
    got = corpus_pipeline.cut_repeated_text(spark, docs, "")
    assert got.columns == docs.columns
    want = [(i, "é" if s == "e" else t or "", s) for i, t, s in rows if s != "f"]
    assert Counter(map(tuple, got.collect())) == Counter((i, t, s, len(t)) for i, t, s in want)


def test_more_text_gets_more_buckets(docs, monkeypatch):
    """Each bucket has room for 4,000 bytes here."""
    tables = {}
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 4000, raising=False)
    monkeypatch.setattr(repeated_text, "table", lambda df, name: tables.setdefault(name, saved(df, name)))
    got = repeated_text.repeated_text(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == kept_by_brute_force(texts_of(docs))
    size = sum(len(t.encode()) for t in texts_of(docs).values())
    used = tables["settled-segments"].select(F.explode("bits.bucket")).distinct().count()
    assert used > size / 4000 / 2 > 8


def test_windows_are_compared_in_slices(monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE", 100)
    rng = np.random.default_rng(5)
    data = np.tile(rng.integers(97, 123, 700).astype(np.uint8), 3)
    starts, low = np.arange(len(data) - 50), {}
    docs = 9 - starts // 300
    windows = [data[s:s + 50].tobytes() for s in starts]
    for w, d in zip(windows, docs):
        low[w] = min(low.get(w, d), d)
    assert repeated_text._earlier_windows(data, starts, docs).tolist() == [low[w] < d for w, d in zip(windows, docs)]


def test_training_needs_little_more_room_than_its_features():
    rng = np.random.default_rng(6)
    rows = [(np.unique(rng.integers(0, toxicity.WEIGHTS, 10_000)).astype(np.int32).tobytes(), None, i % 2) for i in range(1000)]
    tracemalloc.start()
    try:
        toxicity.fit(rows, steps=1)
        assert tracemalloc.get_traced_memory()[1] < 3 * sum(len(r[0]) for r in rows)
    finally:
        tracemalloc.stop()


def test_training_gathers_only_telling_features(spark):
    """Made-up texts, a third of them with an insult: what is gathered is small and gives the same weights as all features."""
    rng = random.Random(8)
    texts = [(f"{'zorkface' if i % 3 == 0 else 'women'} {sentence(rng, 40)} only{i}", int(i % 3 == 0)) for i in range(300)]
    rows = toxicity.training_rows(spark.createDataFrame(texts, "text string, label int"))
    every, few = ([tuple(r) for r in x.collect()] for x in (rows, toxicity.telling_rows(rows)))
    assert len(few) == len(every) and 10 * sum(len(r[0]) for r in few) < sum(len(r[0]) for r in every)
    (all_weights, all_bias), (weights, bias) = toxicity.fit(every), toxicity.fit(few)
    assert weights.any() and np.array_equal(weights, all_weights) and bias == all_bias


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[500:900] = 97
    starts = rng.integers(0, 2950, 2000)
    suffixes = [data[s:s + 50].tobytes() for s in starts]
    assert [suffixes[i] for i in repeated_text.sort_windows(data, starts)] == sorted(suffixes)


def test_benchmark_passages_are_found(spark, nothing):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (12, 25, 40)]
    near = items[2].split()
    near[1] = "changed"  # 34 of 38 shingles remain
    far = " ".join(w if i % 4 else "changed" for i, w in enumerate(items[2].split()))
    texts = [sentence(rng, 50), f"{sentence(rng, 9)} {items[0].upper()} {sentence(rng, 9)}", items[1],
             f"{sentence(rng, 70)}\n{' '.join(near)}", far, None, "", " ".join(items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (7, 0), (7, 1), (7, 2)}
    assert {r.doc_id: r.first_word for r in found if r.doc_id < 4} == {1: 9, 2: 0, 3: 70}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6]
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated(nothing, benchmark).count() == 0


def test_short_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = ["changed", "two changed", "three changed words", "now four changed words"]
    texts = [f"{sentence(rng, 9)} {items[2].upper()} {sentence(rng, 9)}", items[3], items[1], sentence(rng, 30), "three changed"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0, 10, 1), (0, 2, 9, 3), (1, 0, 2, 1), (1, 3, 0, 4), (2, 0, 1, 1), (2, 1, 0, 2), (4, 0, 1, 1)}


def test_hashing_long_text_leaves_no_memory_behind():
    data = np.full(4_000_000, 97, np.uint8)
    tracemalloc.start()
    try:
        prefix = hashing.prefix_hashes(data)
        same = hashing.range_hashes(prefix, np.array([0, 70_000, 3_999_000]), np.array([99, 70_099, 3_999_099]))
        assert len(set(same.tolist())) == 1
        assert tracemalloc.get_traced_memory()[1] < 1.5 * prefix.nbytes
        del prefix
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_byte_bpe_equals_the_library(spark, docs, nothing):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        library = tiktoken.Encoding("made-up", pat_str=byte_bpe.PATTERN, special_tokens={},
                                    mergeable_ranks=byte_bpe.load_ranks(file.read()))
    odd = ["a  b   c \n d ", "don't 's  '", "aaaaaaaaaaaaa aaaa  ", "\x1c \x1d a", " 　x", "a \n", "éé \U0001f600!!"]
    more = spark.createDataFrame([(1001 + 2 * i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(more)
    want = {i: (library.encode_ordinary(t), t.encode()) for i, t in texts_of(both).items()}
    decoded = byte_bpe.decode(byte_bpe.encode(both, path), path)
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in decoded.collect()} == want
    digest = byte_bpe.digests(decoded).filter("doc_id = 1001").first()
    assert digest.decoded_sha256 == hashlib.sha256(odd[0].encode()).hexdigest()
    assert byte_bpe.encode(nothing, path).count() == 0


def byte_bpe_replay() -> tuple[byte_bpe.MergeReplay, dict[bytes, int]]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.load_ranks(file.read())
    return byte_bpe.MergeReplay(ranks), ranks


def test_words_of_all_lengths_are_merged_as_by_the_library():
    import tiktoken

    replay, ranks = byte_bpe_replay()
    library = tiktoken.Encoding("made-up", pat_str=r"\S+", special_tokens={}, mergeable_ranks=ranks)
    rng = random.Random(3)
    words = [rng.choice(("a", "=", "é", "")) * n + "".join(rng.choice("aeinrst") for _ in range(n)) for n in range(1, 70) for _ in range(5)]
    ids, counts = replay([w.encode() for w in words])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(w) for w in words]
    assert [len(x) for x in replay([])] == [0, 0]


def test_many_words_take_few_steps():
    replay, _ = byte_bpe_replay()
    rng, looked_up, rank_of = random.Random(4), [], replay.rank_of
    replay.rank_of = lambda left, right: looked_up.append(len(left)) or rank_of(left, right)
    replay([sentence(rng, 3).replace(" ", "")[:rng.randint(2, 12)].encode() for _ in range(5000)])
    assert len(looked_up) < 50


def test_workers_forget_words_after_a_task(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    byte_bpe.encode(docs.repartition(8), path).write.format("noop").mode("overwrite").save()

    def remembered(batches):
        from framewise.llm import byte_bpe

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(byte_bpe._encoder(os.path.basename(path))[0].code)])], ["n"])

    assert {r.n for r in spark.range(8).repartition(8).mapInArrow(remembered, "n long").collect()} == {0}


def test_token_files_give_back_all_ids(spark, docs, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["J̌ éx ΑΣ İ x́,y", "<|endoftext|>a", "a\x1c!\x1d!", "I'M 12 a\x85b\xa0c", "É"]
    more = spark.createDataFrame([(1001 + 2 * i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(more)
    token_files.write(both, path, 1, f"{scratch}/tokens")
    start = 0
    got = {r.doc_id: tuple(r) for r in token_files.checksums(token_files.read(spark, f"{scratch}/tokens")).collect()}
    for i, text in sorted(texts_of(both).items()):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert got[i] == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write(nothing, path, 1, f"{scratch}/none")
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_tokenizer_gets_each_part_once():
    """Texts made up for the test: special tokens in two cases, punctuation at word ends, odd white space."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_files._Encoder(path)
    texts = ["One two, three.", "one <|EndOfText|> <|endoftext|>. x<|b.", "don't. it's, 's. x'. (a) b) c*** d&&&\n\te!?", "", " ",
             "ß. ẞ. ñ,\r\nN; ªb. Привет, мир. a,\u0338 b.\u0301c", "f</w> g--h- 3.14. a\x1c. b\x85c. d,\xa0e,"]
    for _ in range(2):
        ids, counts = encoder(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [
            e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    parts = encoder.parts.to_pylist()
    assert len(parts) == len(set(parts))
    assert {"one", "two", "three"} < set(parts)
    assert "three." not in parts


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [5], rng.integers(0, 300, 1001), rng.integers(0, 70_000, 200_003), np.arange(70_000)):
        ids = np.array(ids, np.int64)
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_shards_follow_the_published_jumps(spark, nothing):
    def jump(key: int, n: int) -> int:
        shard, after = -1, 0
        while after < n:
            shard, key = after, (key * 2862933555777941757 + 1) % 2**64
            after = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
        return shard

    rows = spark.range(500).select(F.when(F.col("id") > 2, F.col("id")).alias("key"), (F.col("id") % 7).alias("other"))
    got = jump_hash.sharded(rows, "key", 24).withColumn("hash", F.xxhash64(F.col("key").cast("string"))).collect()
    assert all((r.shard, r.grown_shard) == (jump(r.hash % 2**64, 24), jump(r.hash % 2**64, 25)) for r in got)
    for shard in range(24):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert jump_hash.sharded(nothing.select("doc_id"), "doc_id", 3).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(-2**63, 2**63 - 1, 300)
    codes[100:160] = codes[7]  # one frequent code
    codes[200:230] = codes[3] ^ (1 << rng.integers(0, 63, 30))
    rows = spark.createDataFrame([*enumerate(codes.tolist()), (900, None)], "id long, code long")
    got = hamming_search.nearest(rows, rows.filter("id % 20 = 0"), 5).collect()
    for q in range(0, 300, 20):
        distance = np.bitwise_count((codes ^ codes[q]).view(np.uint64))
        want = [i for i in np.lexsort((np.arange(300), distance)).tolist() if i != q][:5]
        assert [r.id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(9)
    insults = ["zorkface", "blargwit", "zorkheads"]
    rows = []
    for i in range(600):
        own = sentence(rng, 40).split()
        if i % 3 == 0:
            own.insert(rng.randrange(40), rng.choice(insults) + ",")
        if i % 5 < 2 or i % 15 == 3:
            own.insert(3, rng.choice(["muslims", "christians"]) if i % 3 else "muslims")
        rows.append((i, " ".join(own), int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"), F.col("doc_id") < 400)
    got = toxicity.scored(docs, model).filter("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got)
    neutral = spark.createDataFrame([(f"{g} read books",) for g in ("muslims", "christians")], "text string")
    scores = [r.score for r in toxicity.scored(neutral, model).collect()]
    assert max(scores) < 0.5 and abs(scores[0] - scores[1]) < 0.05
    assert toxicity.scored(nothing.drop("score"), toxicity.train(nothing, docs.limit(0))).count() == 0


def test_quality_on_labelled_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 40) if i % 3 else " ".join([sentence(rng, 2).upper() + "!!"] * 15), None if i % 7 else "en",
             f"s{i % 5}", 100 if i % 11 else None, i % 3 > 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good boolean")
    labels = docs.filter("doc_id < 300").select("doc_id", F.col("good").cast("int").alias("quality"))
    got = quality.scored(docs, quality.train(docs, labels)).join(docs, "doc_id").filter("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == r.good for r in got]) > 0.97
    assert quality.scored(docs.limit(0), quality.train(docs, labels.limit(0))).count() == 0


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1><a href=/>Home</a></header>
<div class="menu"><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></div>
<div class="cookie-notice">This site uses cookies to make it better for you and for all of us.</div>
<div id=wrap><div class=content><h2>A headline &amp; more</h2><div>
<p>First paragraph with <a href=x>a link</a> and quite some text in it, enough to be read.
<p>Second   paragraph&nbsp;here,<br>with more text than before, as it seems.</div><p>Short.</p></div>
<div class=comments><p>A reader's comment that is much longer than the article itself, on and on and on, with no end
in sight, and still going on about something else entirely, for whatever reason there may be.</p></div></div>
<form>Search</form><script>if (a < b) "</p>"</script><footer>(c)</footer></body></html>"""


def test_page_text(spark):
    pages = {PAGE: "A headline & more\nFirst paragraph with a link and quite some text in it, enough to be read.\n"
                   "Second paragraph here, with more text than before, as it seems.\nShort.",
             "": "", "just 1 < 2 &amp; more": "just 1 < 2 & more", "<p>a<p>b<div": "a\nb",
             "<nav>x</nav><article><header><h1>T</h1></header><section><p>a</section><aside>x</aside>b</article>": "T\na\nb"}
    rows = spark.createDataFrame([(i, None, p, "x") for i, p in enumerate([*pages, None])],
                                 "page_id long, url string, html string, text string")
    assert [r.text for r in html_text.extract(rows).orderBy("page_id").collect()] == [*pages.values(), ""]
