"""A Merkle tree over a dataset, to prove and check single rows.

Each row is a leaf.  The leaves of a group, in the order of their ids, are
reduced eight at a time until one digest is left, the group's; the groups'
digests, in the order of the groups, are reduced likewise to the root.

A parent's digest is a hash over its children one after another.  For each child
the hash *state* before it is kept, so that a changed row is folded into the root
by resuming that state with the new digest and the siblings to its right; the
siblings to its left are not hashed again.

Four levels are reduced in one task, from up to 4,096 leaves; what is left of a
group is reduced in the same way, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import with_running, written

FANOUT, LEVELS = 8, 4
BLOCK = FANOUT ** LEVELS
#: For each level above a node the digests of its siblings, before and after it.
PATH = "array<struct<left: string, right: string>>"


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as text behind its length in bytes and a
    colon; NULL is a hyphen."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def levels_above(n: int) -> int:
    """How often ``n`` nodes are reduced until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


class Subtree:
    """The levels above some neighbouring nodes."""

    def __init__(self, digests: list[str], levels: int):
        nodes = [digest.encode() for digest in digests]
        self._levels = []
        for _ in range(levels):
            states, above = [], []
            for i in range(0, len(nodes), FANOUT):
                state = hashlib.sha256()
                for node in nodes[i:i + FANOUT]:
                    states.append(state.copy())
                    state.update(node)
                above.append(state.hexdigest().encode())
            self._levels.append((nodes, states))
            nodes = above
        self.top = nodes[0].decode()

    def path(self, at: int) -> list[tuple[bytes, bytes]]:
        """Siblings left and right of the node and of each node above it."""
        out = []
        for nodes, _ in self._levels:
            first = at - at % FANOUT
            out.append((b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + FANOUT])))
            at //= FANOUT
        return out

    def fold(self, at: int, digest: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
        """The top if the node had another digest."""
        for (_, states), (_, right) in zip(self._levels, path):
            state = states[at].copy()
            state.update(digest + right)
            digest, at = state.hexdigest().encode(), at // FANOUT
        return digest


def _subtree(table: pa.Table) -> tuple[pa.Table, Subtree]:
    table = table.sort_by("at")
    return table, Subtree(table["digest"].to_pylist(), min(LEVELS, levels_above(table["n"][0].as_py())))


def _top(table: pa.Table) -> pa.Table:
    table, tree = _subtree(table)
    n = table["n"][0].as_py()
    for _ in range(min(LEVELS, levels_above(n))):
        n = -(-n // FANOUT)
    return pa.table({"key": table["key"][:1], "at": pa.array([table["at"][0].as_py() // BLOCK]), "n": pa.array([n]), "digest": [tree.top]})


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node from the one of the node above them all."""
    nodes, tree = _subtree(nodes)
    rest = above["path"][0].as_py()
    paths = [[{"left": a.decode(), "right": b.decode()} for a, b in tree.path(i)] + rest for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"key": nodes["key"], "at": nodes["at"], "top": pa.array(above["top"].to_pylist() * len(nodes), pa.string()), "path": pa.array(paths, kind)})


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Siblings and folded root of every leaf."""
    leaves, tree = _subtree(leaves)
    rest = [(x["left"].encode(), x["right"].encode()) for x in above["path"][0].as_py()]
    states = [(hashlib.sha256(left), right) for left, right in rest]
    siblings, roots = [], []
    for i, now in enumerate(leaves["now"].to_pylist()):
        path = tree.path(i)
        digest = tree.fold(i, now.encode(), path)
        for before, right in states:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        siblings.append([(left + right).decode() for left, right in path + rest])
        roots.append(digest.decode())
    return pa.table({"id": leaves["id"], "leaf": leaves["digest"], "subroot": pa.array(above["top"].to_pylist() * len(leaves), pa.string()),
                     "siblings": pa.array(siblings, pa.list_(pa.string())), "folded_root": pa.array(roots, pa.string())})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("key", F.expr(f"at div {BLOCK}").alias("block"))


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables above, up to one node for each key."""
    tables = [nodes]
    while len(tables) == 1 or not tables[-1].filter("n > 1").isEmpty():
        tables.append(written(_blocks(tables[-1]).applyInArrow(_top, "key string, at long, n long, digest string"), "tree-nodes"))
    return tables


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    counted = with_running(nodes, ["key"], [F.col(x) for x in order], {"at": (F.sum, F.lit(1))})
    return written(counted.withColumn("at", F.col("at") - 1).withColumnRenamed("at_all", "n"), "tree-leaves")


def _paths_down(tables: list[DataFrame], paths: DataFrame) -> DataFrame:
    """From the paths of the highest table to those of the second lowest."""
    for nodes in reversed(tables[1:-1]):
        paths = written(_blocks(nodes).cogroup(paths.groupBy("key", "at")).applyInArrow(_paths, f"key string, at long, top string, path {PATH}"), "tree-paths")
    return paths


def manifest(docs: DataFrame, digest: Column, now: Column | None = None, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """One row (id, leaf, subroot, root, siblings, folded_root) per row of ``docs``.

    ``digest`` is a row's leaf, as ``leaf`` gives it.  Leaves are ordered by id
    within their group, NULL first; rows with equal ids by their digests.  Groups
    are ordered bytewise as text, NULL first.  ``siblings`` proves the row: for
    each level up to the root, the digests beside the row's own, one after
    another.  ``folded_root`` is the root that follows from these and ``now``,
    the row's digest as found today (by default ``digest``); it equals ``root``
    where nothing has changed.  An empty table gives no rows.
    """
    key = F.when(F.col(group_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    rows = docs.select(key.alias("key"), F.col(id_col).alias("id"), digest.alias("digest"), (digest if now is None else now).alias("now"))
    leaves = _numbered(written(rows, "row-digests"), ["id", "digest"])
    tables = _reduced(leaves)
    groups = _reduced(_numbered(tables[-1].select(F.lit("").alias("key"), F.col("key").alias("group"), "digest"), ["group"]))
    root = groups[-1].select("digest").first()
    above = groups[-1].select("key", "at", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    above = _blocks(groups[0]).cogroup(_paths_down(groups, above).groupBy("key", "at")).applyInArrow(_paths, f"key string, at long, top string, path {PATH}")
    above = groups[0].join(above.select("at", "path"), "at").select(F.col("group").alias("key"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("top"), "path")
    paths = _paths_down(tables, written(above, "group-paths"))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    proofs = _blocks(leaves).cogroup(paths.groupBy("key", "at")).applyInArrow(_proofs, f"id {id_type}, leaf string, subroot string, siblings array<string>, folded_root string")
    return proofs.select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root[0] if root else None).alias("root"), "siblings", "folded_root")
