"""Removal of passages that an earlier document already holds, by suffix sorting.

A byte is removed when it lies in a string of 50 bytes that also starts in a
document with a smaller id. Comparing every such string of a corpus would
shuffle many times its size, so strings are grouped by content first:

1. texts are packed into blocks of documents;
2. the windows of 50 bytes of each text are cut into segments of neighbours
   that hold the same smallest 16-byte string (their anchor). Equal windows
   have equal anchors wherever they occur. Each block sends one row of its
   distinct segments per bucket; where a whole segment occurs in an earlier
   document, one bit comes back and settles all of its windows;
3. segments whose anchor also occurs in other surroundings can share some of
   their windows. Their bytes are gathered by anchor, and their suffixes are
   sorted: prefix hashes and a binary search give the common extension of two
   suffixes, so a comparison in the mergesort takes logarithmic time. Equal
   neighbours are verified byte by byte;
4. each block marks the bytes of its removed windows.

What a task holds is a block or a bucket, never all documents of a passage:
within a block, a repeated segment is sent once. A larger corpus gets more
buckets, not larger ones, and a bucket compares its windows slice by slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewise.llm.common import buckets, documents
from framewise.llm.hashing import U64, inverse_powers, mix, pieces, prefix_hashes, range_hashes, utf8_column
from framewise.llm.parts import ranges
from framewise.session import bounded_batches
from framewise.sources.tables import saved as table

WINDOW = 50
ANCHOR = 16
BLOCK_BYTES = 8 << 20
# Text whose segments share a bucket, and windows of a bucket that are compared at once.
BUCKET_BYTES = 16 << 20
SLICE = 1 << 20
LAST = np.int64(2**63 - 1)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents packed into blocks: rows (block, size, ids, offsets, text, others), the text compressed.

    `size` is the number of its bytes. `others` holds any further columns of
    the documents as an Arrow stream.
    """
    def pack(n: int, ids: list, lengths: list, texts: list, others: list) -> pa.RecordBatch:
        text = b"".join(texts)
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, others[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for part in others:
                writer.write_batch(part)
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + n]), pa.array([len(text)]),
            pa.array([np.concatenate(ids).tobytes()], pa.binary()),
            pa.array([np.cumsum(np.concatenate([np.zeros(1, np.int64), *lengths])).tobytes()], pa.binary()),
            pa.array([pa.compress(text, "zstd", asbytes=True)], pa.binary()),
            pa.array([stream.getvalue().to_pybytes()], pa.binary())], ["block", "size", "ids", "offsets", "text", "others"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, ids, lengths, texts, others = 0, [], [], [], []
        for batch in batches:
            key = batch.column(0).fill_null(int(LAST)).to_numpy(zero_copy_only=False)
            data, offsets = utf8_column(batch.column(1))
            for i, j, part, at in pieces(data, offsets):
                ids.append(key[i:j])
                lengths.append(np.diff(at))
                texts.append(part.tobytes())
                others.append(batch.select(batch.schema.names[2:]).slice(i, j - i))
                if sum(map(len, texts)) >= BLOCK_BYTES:
                    yield pack(n, ids, lengths, texts, others)
                    n, ids, lengths, texts, others = n + 1, [], [], [], []
        if ids:
            yield pack(n, ids, lengths, texts, others)

    return docs.mapInArrow(step, "block long, size long, ids binary, offsets binary, text binary, others binary")


def _unpack(ids: bytes, offsets: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.frombuffer(offsets, np.int64)
    data = pa.decompress(text, decompressed_size=int(at[-1]), codec="zstd", asbytes=True) if at[-1] else b""
    return np.frombuffer(ids, np.int64), at, np.frombuffer(data, np.uint8)


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, end, anchor, hash of the bytes, text index."""
    out = []
    for i, _, part, at in pieces(data, offsets):
        n = len(part)
        if n < WINDOW:
            continue
        prefix = prefix_hashes(part)
        least = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * inverse_powers(np.arange(n + 1 - ANCHOR)))
        width, target = 1, WINDOW - ANCHOR + 1
        while width < target:
            by = min(width, target - width)
            least = np.minimum(least[:-by], least[by:])
            width += by
        valid = np.ones(len(least) + 1, bool)
        valid[-1] = False
        last = np.maximum(at[1:] - WINDOW + 1, at[:-1])
        for k in range(WINDOW - 1):
            place = last + k
            valid[place[(place < at[1:]) & (place < len(least))]] = False
        start = valid[:-1].copy()
        start[1:] &= ~valid[:-2] | (least[1:] != least[:-1])
        begin = np.flatnonzero(start)
        stop = valid[:-1] & ~valid[1:]
        stop[:-1] |= valid[:-2] & start[1:]
        end = np.flatnonzero(stop) + 1
        out.append((begin + offsets[i], end + offsets[i], least[begin],
                    range_hashes(prefix, begin, end + WINDOW - 1),
                    np.searchsorted(at, begin, side="right") - 1 + i))
    if not out:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.astype(U64), empty.astype(U64), empty
    return tuple(np.concatenate(x) for x in zip(*out))


class _Distinct:
    """The distinct segments of a block, ordered by bucket and anchor, with their smallest document."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, n_buckets: int):
        self.begin, self.end, anchor, content, text = _segments(data, offsets)
        self.doc = ids[text]
        bucket = (anchor % U64(n_buckets)).astype(np.int64)
        order = np.lexsort((self.doc, content, anchor, bucket))
        a, c = anchor[order], content[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
        self.first = order[new]
        self.of = np.zeros(len(order), np.int64)  # distinct segment of each segment
        self.of[order] = np.cumsum(new) - 1
        self.anchor, self.content, self.low = a[new], c[new], self.doc[self.first]
        self.edge = np.searchsorted(bucket[self.first], np.arange(n_buckets + 1))


def _bits(rows: list | None, length: int, edge: np.ndarray) -> np.ndarray:
    """Bits that came back per bucket, laid out in the order in which they were sent."""
    out = np.zeros(length, bool)
    for row in rows or ():
        a, b = edge[row["bucket"]], edge[row["bucket"] + 1]
        out[a:b] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=b - a).astype(bool)
    return out


def sort_windows(data: np.ndarray, starts: np.ndarray, size: int = WINDOW,
                 prefix: np.ndarray | None = None) -> np.ndarray:
    """Order of the suffixes at `starts` by their first `size` bytes, as a stable mergesort.

    Suffixes with equal hashes move together, and are first grouped by their
    leading eight bytes. Within a group, sorted runs are merged pairwise: a
    suffix finds its place in the other run by binary search, and two suffixes
    are compared by the length of their common extension, itself found by
    binary search over prefix hashes, which `prefix` may bring along.
    """
    prefix = prefix_hashes(data) if prefix is None else prefix
    content = range_hashes(prefix, starts, starts + size)
    together = np.argsort(content, kind="stable")
    cut = np.flatnonzero(np.r_[True, content[together[1:]] != content[together[:-1]]]) if len(starts) else together
    many = np.diff(np.r_[cut, len(starts)])
    starts = starts[together[cut]]
    head = np.zeros(len(starts), U64)
    for k in range(8):
        head = (head << U64(8)) | data[starts + k].astype(U64)
    order = np.argsort(head, kind="stable")
    head = head[order]
    new = np.r_[True, head[1:] != head[:-1]] if len(head) else np.zeros(0, bool)
    group = np.flatnonzero(new)
    length = np.diff(np.r_[group, len(head)])
    place = np.flatnonzero(np.repeat(length, length) > 1)
    base = np.repeat(group, length)[place]
    top = base + np.repeat(length, length)[place]

    def less(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether suffix x comes before suffix y, and whether both are equal."""
        from_x, from_y = inverse_powers(x), inverse_powers(y)
        low, high = np.full(len(x), 8), np.full(len(x), size)
        while (low < high).any():
            mid = (low + high + 1) >> 1
            same = (prefix[x + mid] - prefix[x]) * from_x == (prefix[y + mid] - prefix[y]) * from_y
            low, high = np.where(same, mid, low), np.where(same, high, mid - 1)
        equal = low == size
        low = np.where(equal, 0, low)
        return ~equal & (data[x + low] < data[y + low]), equal

    run = 1
    while len(place):
        alive = top - base > run
        place, base, top = place[alive], base[alive], top[alive]
        if not len(place):
            break
        own = (place - base) // run
        left = own % 2 == 0
        pair = base + (own - own % 2) * run
        low = np.where(left, pair + run, pair)
        low = np.minimum(low, top)
        high = np.minimum(low + run, top)
        first = low.copy()
        me = starts[order[place]]
        while True:
            go = np.flatnonzero(low < high)
            if not len(go):
                break
            mid = (low[go] + high[go]) >> 1
            before, equal = less(starts[order[mid]], me[go])
            before |= equal & ~left[go]  # equal suffixes keep their order
            low[go] = np.where(before, mid + 1, low[go])
            high[go] = np.where(before, high[go], mid)
        target = pair + (place - base - own * run) + (low - first)
        order[target] = order[place]
        run *= 2
    return together[ranges(cut[order], many[order])]


def _earlier_windows(data: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, whether a document with a smaller id holds the same bytes.

    Equal windows have equal hashes, so each slice of the hashes is compared by itself.
    """
    prefix, content = prefix_hashes(data), np.zeros(len(starts), U64)
    for i in range(0, len(starts), SLICE):
        content[i:i + SLICE] = range_hashes(prefix, starts[i:i + SLICE], starts[i:i + SLICE] + WINDOW)
    out, slices = np.zeros(len(starts), bool), len(starts) // SLICE + 1
    for k in range(slices):
        some = np.flatnonzero(content % U64(slices) == k)
        # A window whose hash occurs once equals no other.
        _, which, count = np.unique(content[some], return_inverse=True, return_counts=True)
        again = some[count[which] > 1]
        if len(again):
            out[again] = _after_equals(data, prefix, starts[again], docs[again])
    return out


def _after_equals(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, whether one of the others has the same bytes and a smaller document."""
    order = sort_windows(data, starts, prefix=prefix)
    at = starts[order]
    new = np.ones(len(at), bool)
    for i in range(1, len(at), 1 << 16):
        j = min(i + (1 << 16), len(at))
        offset = np.arange(WINDOW)
        new[i:j] = (data[at[i:j, None] + offset] != data[at[i - 1:j - 1, None] + offset]).any(axis=1)
    cut = np.flatnonzero(new)
    low = np.repeat(np.minimum.reduceat(docs[order], cut), np.diff(np.r_[cut, len(at)]))
    out = np.zeros(len(at), bool)
    out[order] = low < docs[order]
    return out


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Extend removed ranges to whole UTF-8 characters."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first) or not removed.any():
        return removed
    first[0] = 0
    return np.repeat(np.logical_or.reduceat(removed, first), np.diff(np.r_[first, len(data)]))


def repeated_text(docs: DataFrame, whole_characters: bool = False, with_row: bool = False) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed.

    With `whole_characters`, a character that loses a byte goes altogether, so
    that `kept` is valid text. With `with_row`, a last column `row` holds the
    other columns of each input row and its doc_id, unchanged.

    Returns doc_id, n_bytes (UTF-8 bytes of the text), kept (the remaining
    bytes, in order) and starts and ends (byte ranges removed, maximal and in
    order). Null text counts as empty; texts under 50 bytes are kept whole.
    Rows with equal doc_id don't remove each other's text; a null doc_id comes
    after all others. An empty table gives an empty result. Without `with_row`,
    other columns are not read.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    schema = StructType.fromDDL("doc_id long, n_bytes long, kept binary, starts array<long>, ends array<long>")
    if with_row:
        docs = documents(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
        schema = schema.add(docs.schema["row"])
    else:
        docs = documents(docs)
    blocks = table(_blocks(docs), "text-blocks")
    n_buckets = max(buckets(spark), math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / BUCKET_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, data = _unpack(row["ids"], row["offsets"], row["text"])
                own = _Distinct(ids, data, offsets, n_buckets)
                full = np.flatnonzero(np.diff(own.edge))
                cut = [slice(own.edge[b], own.edge[b + 1]) for b in full]
                base = int(ids.min())
                kind = np.uint32 if int(ids.max()) - base < 1 << 32 else np.int64
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array([row["block"]] * len(full), pa.int64()),
                     pa.array([base] * len(full), pa.int64()),
                     pa.array([(own.anchor[c] >> U64(32)).astype(np.uint32).tobytes() for c in cut], pa.binary()),
                     pa.array([own.content[c].tobytes() for c in cut], pa.binary()),
                     pa.array([(own.low[c] - base).astype(kind).tobytes() for c in cut], pa.binary())],
                    ["bucket", "block", "base", "anchor", "content", "low"])

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        anchor = np.frombuffer(b"".join(rows["anchor"]), np.uint32)
        content = np.frombuffer(b"".join(rows["content"]), np.uint64)
        size = [len(x) // 4 for x in rows["anchor"]]
        low = np.concatenate([np.frombuffer(x, np.uint32 if len(x) == 4 * n else np.int64).astype(np.int64) + b
                              for x, n, b in zip(rows["low"], size, rows["base"])])
        order = np.lexsort((low, content, anchor))
        a, c, d = anchor[order], content[order], low[order]
        new = np.r_[True, (a[1:] != a[:-1]) | (c[1:] != c[:-1])]
        cut = np.flatnonzero(new)
        earlier = np.repeat(d[cut], np.diff(np.r_[cut, len(d)])) < d
        turn = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
        several = np.repeat(np.add.reduceat(new.astype(np.int64), turn), np.diff(np.r_[turn, len(a)])) > 1
        bits = np.zeros((2, len(order)), bool)
        bits[0, order], bits[1, order] = earlier, several & ~earlier
        edge = np.cumsum([0, *size])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], **{
            name: [np.packbits(b[i:j]).tobytes() for i, j in zip(edge[:-1], edge[1:])]
            for name, b in (("bits", bits[0]), ("open", bits[1]))}})

    def of_block(rows: DataFrame, *names: str) -> DataFrame:
        return rows.groupBy("block").agg(*[
            F.collect_list(F.struct("bucket", F.col(n).alias("bits"))).alias(n) for n in names])

    settled = table(of_block(
        blocks.drop("others").mapInArrow(send, "bucket long, block long, base long, anchor binary, content binary, low binary")
        .groupBy("bucket").applyInPandas(settle, "block long, bucket long, bits binary, open binary"),
        "bits", "open"), "settled-segments")

    def open_segments(own: _Distinct, row: dict) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.flatnonzero(_bits(row["open"], len(own.first), own.edge))
        return chosen, np.searchsorted(chosen, own.edge)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, data = _unpack(row["ids"], row["offsets"], row["text"])
                own = _Distinct(ids, data, offsets, n_buckets)
                chosen, edge = open_segments(own, row)
                begin = own.begin[own.first[chosen]]
                size = own.end[own.first[chosen]] + WINDOW - 1 - begin
                shift = np.cumsum(size) - size
                text = data[np.repeat(begin - shift, size) + np.arange(size.sum())]
                byte = np.r_[shift, size.sum()][edge]
                full = np.flatnonzero(np.diff(edge))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array([row["block"]] * len(full), pa.int64()),
                     pa.array([text[byte[b]:byte[b + 1]].tobytes() for b in full], pa.binary()),
                     pa.array([size[edge[b]:edge[b + 1]].tobytes() for b in full], pa.binary()),
                     pa.array([own.low[chosen[edge[b]:edge[b + 1]]].tobytes() for b in full], pa.binary())],
                    ["bucket", "block", "text", "size", "low"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["text"]), np.uint8)
        size = np.frombuffer(b"".join(rows["size"]), np.int64)
        low = np.frombuffer(b"".join(rows["low"]), np.int64)
        count = size - WINDOW + 1
        starts = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
        earlier = _earlier_windows(data, starts, np.repeat(low, count))
        edge = np.cumsum([0, *(int(np.sum(np.frombuffer(x, np.int64) - WINDOW + 1)) for x in rows["size"])])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "bits": [
            np.packbits(earlier[i:j]).tobytes() for i, j in zip(edge[:-1], edge[1:])]})

    known = blocks.join(settled, "block", "left")
    windows = table(of_block(
        known.drop("others").mapInArrow(surroundings, "bucket long, block long, text binary, size binary, low binary")
        .groupBy("bucket").applyInPandas(compare, "block long, bucket long, bits binary")
        .withColumnRenamed("bits", "windows"), "windows"), "settled-windows")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, data = _unpack(row["ids"], row["offsets"], row["text"])
                own = _Distinct(ids, data, offsets, n_buckets)
                gone = (_bits(row["bits"], len(own.first), own.edge))[own.of] | (own.doc > own.low[own.of])
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, own.begin[gone], 1)
                np.add.at(change, own.end[gone] + WINDOW - 1, -1)
                chosen, edge = open_segments(own, row)
                first = own.first[chosen]
                total = np.r_[0, np.cumsum(own.end[first] - own.begin[first])]
                hit = _bits(row["windows"], int(total[-1]), total[edge])
                # What holds for the windows of a distinct segment holds wherever its document repeats it.
                sent = np.full(len(own.first), -1)
                sent[chosen] = np.arange(len(chosen))
                sent = sent[own.of]
                again = np.flatnonzero((sent >= 0) & ~gone)
                count = own.end[again] - own.begin[again]
                at = ranges(own.begin[again], count)[hit[ranges(total[sent[again]], count)]]
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
                removed = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    removed = _whole_characters(data, removed)
                yield _kept(ids, offsets, data, removed, pa.ipc.open_stream(row["others"]).read_all())

    def _kept(ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, removed: np.ndarray,
              others: pa.Table) -> pa.RecordBatch:
        rest = data[~removed].tobytes()
        at = np.r_[0, np.cumsum(~removed)][offsets]
        begin, end = removed.copy(), removed.copy()
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begin[1:] &= ~removed[:-1]
        end[:-1] &= ~removed[1:]
        begin[inner] |= removed[inner]
        end[inner - 1] |= removed[inner - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        cut = np.searchsorted(starts, offsets)
        shift = np.repeat(offsets[:-1], np.diff(cut))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == LAST), pa.array(np.diff(offsets)),
             pa.array([rest[i:j] for i, j in zip(at[:-1], at[1:])], pa.binary()),
             pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(starts - shift)),
             pa.ListArray.from_arrays(cut.astype(np.int32), pa.array(ends - shift)),
             *(c.combine_chunks() for c in others.columns)],
            ["doc_id", "n_bytes", "kept", "starts", "ends", *others.column_names])

    return known.join(windows, "block", "left").mapInArrow(keep, schema)
