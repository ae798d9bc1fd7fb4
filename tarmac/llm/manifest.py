"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group, in the order of their keys, form a tree in which
each node is the digest of up to three; the trees' tops, in the order of their groups, form
another one, whose top is the root.  A row's proof are the digests beside its path, with
which its leaf alone gives the root again.

Trees are worked through forward in time.  A priority queue, ordered by the nodes' labels
(level, place), holds digests until the parent that needs them is due.  A task does so with
a block of seven levels; between blocks the queue is a table on shared storage, dealt out by
label.  A second sweep in reversed order hands each node's proof down to its children, until
the leaves have theirs.  No task sees more than one block, however large a group is.

Null groups come first and are a group of their own, apart from ''.  Rows that repeat a key,
or have none, are leaves of their own, ordered by their digests; rows without a key come first.
An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tarmac.llm.storage import written
from tarmac.operators.ordering import dense_ids

FAN = 3
#: Levels of a tree that one task works through at once: blocks of 2187 leaves.
LEVELS = 7

#: What stands beside a path on one level, left and right, and the same from there on up.
Proof = tuple[str, str, "Proof"] | None


def digest(children: Sequence[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def forward(leaves: Sequence[str], height: int) -> dict[tuple[int, int], str]:
    """All nodes by (level, place), up to the one at ``height``, in the order in which they are made."""
    nodes = {(0, place): leaf for place, leaf in enumerate(leaves)}
    queue = [((1, place // FAN), place, leaf) for place, leaf in enumerate(leaves)]
    while queue[0][0][0] <= height:
        due, children = queue[0][0], []
        while queue and queue[0][0] == due:
            children.append(heappop(queue)[2])
        nodes[due] = digest(children)
        heappush(queue, ((due[0] + 1, due[1] // FAN), due[1], nodes[due]))
    return nodes


def backward(nodes: Mapping[tuple[int, int], str], top: Proof) -> list[Proof]:
    """Proofs of all leaves, from the nodes of ``forward`` and the proof of the highest."""
    labels = list(nodes)
    proofs = {labels[-1]: top}
    for level, place in reversed(labels):
        if level:
            own = proofs.pop((level, place))
            below = [(level - 1, i) for i in range(FAN * place, FAN * place + FAN) if (level - 1, i) in nodes]
            digests = [nodes[child] for child in below]
            for i, child in enumerate(below):
                proofs[child] = "".join(digests[:i]), "".join(digests[i + 1:]), own
    return [proofs[label] for label in labels if not label[0]]


def steps(proof: Proof) -> list[str]:
    """A proof as a flat list: left and right of the path, level by level."""
    out = []
    while proof:
        out += proof[:2]
        proof = proof[2]
    return out


def fold(leaf: str, proof: Proof) -> str:
    """The root that a leaf and its proof give."""
    while proof:
        leaf, proof = digest([proof[0], leaf, proof[1]]), proof[2]
    return leaf


def in_order(block: pa.Table, levels: int) -> tuple[pa.Table, dict[tuple[int, int], str]]:
    """A block's rows by place, and its nodes: on all levels if its tree goes on, else until one is left."""
    block, height, leaves = block.sort_by("place"), 0, block["leaves"][0].as_py()
    while height < levels and leaves > 1:
        height, leaves = height + 1, -(-leaves // FAN)
    return block, forward(block["digest"].to_pylist(), height)


def block_no(levels: int) -> Column:
    return F.expr(f"place div {FAN ** levels}").alias("block")


def climb(trees: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of (tree, place, leaves, digest): the given one, then the tops of its blocks, and
    so on until each tree has one node left."""
    def tops(block: pa.Table) -> pa.Table:
        block, nodes = in_order(block, levels)
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() // FAN ** levels],
                         "leaves": [-(-block["leaves"][0].as_py() // FAN ** levels)], "digest": [next(reversed(nodes.values()))]})

    tables = [trees]
    while True:
        tables.append(written(tables[-1].groupBy("tree", block_no(levels)).applyInArrow(
            tops, "tree string, place long, leaves long, digest string"), "nodes"))
        if (tables[-1].agg(F.max("leaves")).first()[0] or 0) <= 1:
            return tables


def descend(rows: DataFrame, tops: DataFrame, levels: int, finish: Callable[[pa.Table, list[Proof], pa.Table], pa.Table],
            schema: str) -> DataFrame:
    """Hand the proofs of block tops (tree, place, proof, ...) down to the rows of the blocks.

    ``finish`` makes the result from a block's rows, their proofs and the row of its top.
    """
    def hand_down(block: pa.Table, top: pa.Table) -> pa.Table:
        above: Proof = None
        beside = top["proof"][0].as_py()
        for i in range(len(beside) - 2, -1, -2):
            above = beside[i], beside[i + 1], above
        block, nodes = in_order(block, levels)
        return finish(block, backward(nodes, above), top)

    return (rows.groupBy("tree", block_no(levels)).cogroup(tops.groupBy("tree", F.col("place").alias("block")))
            .applyInArrow(hand_down, schema))


def with_proofs(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The proofs of the blocks that the lowest table has, from those of the trees' tops."""
    def keep(block: pa.Table, proofs: list[Proof], top: pa.Table) -> pa.Table:
        return pa.table({"tree": block["tree"], "place": block["place"], "proof": pa.array(map(steps, proofs), pa.list_(pa.string())),
                         "subroot": [top["subroot"][0].as_py()] * len(block)})

    for table in reversed(tables[1:-1]):
        tops = written(descend(table, tops, levels, keep, "tree string, place long, proof array<string>, subroot string"), "proofs")
    return tops


def leaf(values: Sequence[Column]) -> Column:
    """Digest of some values, each with its length so that no two rows look alike."""
    text = lambda v: v.cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")) for v in values]), 256)


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their place in their tree and the tree's number of leaves."""
    rows = dense_ids(leaves, ["tree", *order], "place")
    trees = rows.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    return written(rows.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first"), "leaves")


def manifest(docs: DataFrame, columns: Sequence[str], group: str, key: str, now: Mapping[str, Column] | None = None,
             levels: int = LEVELS) -> DataFrame:
    """Key, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of every row, and whether a later
    state is ``verified``: if the root that it gives with the old proof (``folded_root``) is the same.

    ``columns`` are what a leaf covers; ``now`` has the later state of those that may have changed.
    """
    values = {c: F.col(f"`{c}`") for c in columns}
    changed = [~values[c].eqNullSafe(v) for c, v in (now or {}).items()]
    later = leaf([(now or {}).get(c, v) for c, v in values.items()])
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"), F.col(f"`{key}`").alias("id"),
        leaf(list(values.values())).alias("digest"), (F.when(F.array_contains(F.array(*changed), True), later) if changed else F.lit(None).cast("string")).alias("later"))
    rows = numbered(written(leaves, "digests"), ["id", "digest", "later"])
    tables = climb(rows.select("tree", "place", "leaves", "digest"), levels)

    # the trees' tops are the leaves of one more tree
    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    crown = numbered(subroots, ["name"])
    upper = climb(crown.select("tree", "place", "leaves", "digest"), levels)
    root = next((r.digest for r in upper[-1].collect()), None)
    start = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))

    def named(block: pa.Table, proofs: list[Proof], top: pa.Table) -> pa.Table:
        return pa.table({"tree": block["name"], "place": pa.array([0] * len(block), pa.int64()),
                         "proof": pa.array(map(steps, proofs), pa.list_(pa.string())), "subroot": block["digest"]})

    tops = written(descend(crown, with_proofs(upper, start, levels), levels, named, "tree string, place long, proof array<string>, subroot string"), "proofs")

    def verdicts(block: pa.Table, proofs: list[Proof], top: pa.Table) -> pa.Table:
        digests = block["digest"].to_pylist()
        current = [now or old for now, old in zip(block["later"].to_pylist(), digests)]
        return pa.table({"id": block["id"], "leaf": digests, "subroot": [top["subroot"][0].as_py()] * len(block),
                         "proof_sha256": [digest(steps(p)) for p in proofs], "folded_root": list(map(fold, current, proofs))})

    kind = docs.schema[key].dataType.simpleString()
    proved = descend(rows, with_proofs(tables, tops, levels), levels, verdicts,
                     f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select(F.col("id").alias(key), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root).cast("string")).alias("verified"))
