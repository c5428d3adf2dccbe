"""A manifest of a table as a tree of SHA-256 digests, with a proof for each row.

A row's digest is a leaf. The leaves of a group (a source, say) stand in order;
every three in a row are hashed to their parent until one node is left, and the
nodes of all groups are hashed on to a single root in the same way. A parent
keeps a copy of its hash state before each of its children. To see which root a
changed leaf would lead to, the state before it is taken up again, with the
changed digest and the siblings to the right only.

Trees are cut into blocks of `SIZE` nodes that lie `LEVELS` levels below their
common ancestor. Tasks work on whole blocks, one at a time, so neither the
number of rows nor the size of a group matters to a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.sources.tables import saved as table

CHILDREN = 3
LEVELS = 7
SIZE = CHILDREN ** LEVELS

PATH = "array<struct<left: string, right: string>>"
# A row is a node, or the path from its block to the root, which stands before the nodes of that block.
ROW = f"tree long, block long, pos long, n long, id long, digest string, claimed string, root string, subroot string, path {PATH}"
NODE = "tree long, pos long, n long, digest string"
STEP = f"tree long, pos long, digest string, root string, subroot string, path {PATH}"
PROOF = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """`rows` with pos, the place within the group from 0, and n, the size of the group.

    Rows are sorted over all partitions, so a large group lies in many of them.
    What comes before a partition is summed from a row per group and partition.
    """
    keys = [*groups, *order]
    number = F.monotonically_increasing_id()  # partition number, then 33 bits for the row within it
    placed = table(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", number)
                   .withColumn("_part", F.shiftright("_at", 33)), name)
    runs = placed.groupBy(*groups, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_part").alias("_run"), "_first",
                       F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                       F.sum("_size").over(Window.partitionBy(*groups)).alias("n"))
    same = F.col("_part") == F.col("_run")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return placed.join(runs, same).select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("pos"), "n")


def _levels(n: int, most: int) -> int:
    """Levels between the `n` nodes of a tree and its top, or the end of their block after the `most` it spans."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // CHILDREN), levels + 1
    return levels


def _rise(nodes: list[str], levels: int) -> list[list[str]]:
    """Digests of all levels, from the nodes up."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i:i + CHILDREN]).encode()).hexdigest()
                    for i in range(0, len(below), CHILDREN)])
    return out


def _by_block(rows: DataFrame, work: Callable[[dict | None, dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply `work` to each block: the path row before it, if any, and its nodes in order."""
    for column in ROW.split(", ", 9):
        name, kind = column.split(" ", 1)
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    names = [c.split(" ", 1)[0] for c in ROW.split(", ", 9)]
    result = rows.sparkSession.createDataFrame([], schema).schema

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(result)
        held = None

        def done(block: dict[str, list]) -> pa.RecordBatch:
            path = {k: v.pop(0) for k, v in block.items()} if block["pos"][0] < 0 else None
            out = work(path, block)
            return pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in target], schema=target)

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {k: c.to_pylist() for k, c in zip(names, batch.columns)}
            keys = list(zip(columns["tree"], columns["block"]))
            cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = {k: v[a:b] for k, v in columns.items()}
                if held and (held["tree"][0], held["block"][0]) == keys[a]:
                    for k, v in part.items():
                        held[k] += v
                else:
                    if held:
                        yield done(held)
                    held = part
        if held:
            yield done(held)

    return rows.select(*names).repartition("tree", "block").sortWithinPartitions("tree", "block", "pos") \
        .mapInArrow(step, schema)


def _ascend(nodes: DataFrame) -> DataFrame:
    """The common ancestor of each block of nodes."""
    def work(_: dict | None, block: dict[str, list]) -> dict[str, list]:
        n = block["n"][0]
        return {"tree": block["tree"][:1], "pos": block["block"][:1], "n": [-(-n // SIZE)],
                "digest": _rise(block["digest"], _levels(n, LEVELS))[-1]}

    return _by_block(nodes.withColumn("block", F.floor(F.col("pos") / SIZE)), work, NODE)


def _all_rounds(nodes: DataFrame, n: int) -> list[DataFrame]:
    """The nodes, their blocks' ancestors and so on, until each tree has a single node; `n` is the size of the largest."""
    rounds = [nodes]
    while n > 1:
        rounds.append(table(_ascend(rounds[-1]), "manifest-nodes"))
        n = -(-n // SIZE)
    return rounds


def _siblings(levels: list[list[str]], i: int) -> list[dict[str, str]]:
    """Siblings to the left and right of node `i` and of each of its ancestors in the block."""
    out = []
    for nodes in levels[:-1]:
        first = i - i % CHILDREN
        out.append({"left": "".join(nodes[first:i]), "right": "".join(nodes[i + 1:first + CHILDREN])})
        i //= CHILDREN
    return out


def _with_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes by block, with the path of the block's ancestor before them."""
    above = paths.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), "root", "subroot", "path")
    return nodes.withColumn("block", F.floor(F.col("pos") / SIZE)).unionByName(above, allowMissingColumns=True)


def _descend(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The path to the root of each node, from those of the nodes' ancestors."""
    def work(above: dict, block: dict[str, list]) -> dict[str, list]:
        levels = _rise(block["digest"], _levels(block["n"][0], LEVELS))
        size = len(block["pos"])
        return {"tree": block["tree"], "pos": block["pos"], "digest": block["digest"], "root": [above["root"]] * size,
                "subroot": [above["subroot"]] * size, "path": [_siblings(levels, i) + above["path"] for i in range(size)]}

    return table(_by_block(_with_paths(nodes, paths), work, STEP), "manifest-paths")


def _fold(leaves: DataFrame, paths: DataFrame) -> DataFrame:
    """Per leaf its proof and the root that its claimed digest leads to."""
    def work(above: dict, block: dict[str, list]) -> dict[str, list]:
        levels = _rise(block["digest"], _levels(block["n"][0], LEVELS))
        # For each node, the state of its parent before it, and the siblings that follow.
        states, after, beside = [], [], []
        for nodes in levels[:-1]:
            states.append([])
            after.append([])
            beside.append([])
            for first in range(0, len(nodes), CHILDREN):
                state, run = hashlib.sha256(), nodes[first:first + CHILDREN]
                for k, node in enumerate(run):
                    states[-1].append(state.copy())
                    after[-1].append("".join(run[k + 1:]).encode())
                    beside[-1].append("".join(run[:k] + run[k + 1:]).encode())
                    state.update(node.encode())
        upper = [(hashlib.sha256(x["left"].encode()), x["right"].encode()) for x in above["path"]]
        rest = "".join(x["left"] + x["right"] for x in above["path"]).encode()
        proofs, folded = [], []
        for i, digest in enumerate(block["claimed"]):
            siblings = []
            for state, right, near in zip(states, after, beside):
                siblings.append(near[i])
                resumed = state[i].copy()
                resumed.update(digest.encode() + right[i])
                digest, i = resumed.hexdigest(), i // CHILDREN
            for state, right in upper:
                resumed = state.copy()
                resumed.update(digest.encode() + right)
                digest = resumed.hexdigest()
            folded.append(digest)
            proofs.append(hashlib.sha256(b"".join(siblings) + rest).hexdigest())
        size = len(folded)
        return {"id": block["id"], "leaf": block["digest"], "subroot": [above["subroot"]] * size,
                "root": [above["root"]] * size, "proof_sha256": proofs, "folded_root": folded,
                "verified": [f == above["root"] for f in folded]}

    return _by_block(_with_paths(leaves, paths), work, PROOF)


def proofs(rows: DataFrame) -> DataFrame:
    """Build the tree over `rows` and check a claimed digest for each of them.

    `rows` has the columns group, id (long), digest (the leaf, lowercase hex)
    and claimed (the digest that someone presents for the row). Groups stand in
    ascending order, null first; leaves in a group by id, null first, then by
    digest. Returns id, leaf, subroot (of the group), root, proof_sha256 (a hash
    of all siblings on the way to the root, left to right), folded_root (the
    root that the claimed digest leads to) and verified (whether it is the
    root). Repeated rows are leaves of their own; an empty table gives an empty
    result. Other columns are not read.
    """
    placed = _placed(rows.select(F.col("group").alias("_group"), F.col("id").cast("long").alias("id"), "digest", "claimed"),
                     ["_group"], ["id", "digest"], "manifest-leaves")
    placed = table(placed, "manifest-places")
    groups = table(_placed(placed.groupBy("_group").agg(F.max("n").alias("size")), [], ["_group"], "manifest-groups"),
                   "manifest-trees")
    largest, trees = groups.agg(F.max("size"), F.max("n")).first()
    if not trees:
        return rows.sparkSession.createDataFrame([], PROOF)
    tree = groups.select(F.col("_group").alias("_name"), F.col("pos").alias("tree"))
    leaves = placed.join(tree, F.col("_group").eqNullSafe(F.col("_name"))).select("tree", "pos", "n", "id", "digest", "claimed")

    rounds = _all_rounds(leaves.select("tree", "pos", "n", "digest"), largest)
    tops = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                             F.lit(trees).cast("long").alias("n"), "digest")
    above = _all_rounds(tops, trees)
    none = F.lit(None).cast("string")
    paths = above[-1].select("tree", "pos", "digest", F.col("digest").alias("root"), none.alias("subroot"),
                             F.array().cast(PATH).alias("path"))
    for nodes in above[-2::-1]:
        paths = _descend(nodes, paths)
    # The nodes of the upper tree are the subroots.
    paths = paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", "root",
                         F.col("digest").alias("subroot"), "path")
    for nodes in rounds[-2:0:-1]:
        paths = _descend(nodes, paths)
    return _fold(leaves, paths)
