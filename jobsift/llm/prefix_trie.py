"""A trie over conversations that begin with the same turns.

Every conversation is cut into blocks of WIDTH turns, one column each.  A block
is keyed by the node where it begins, a hash of all turns before it, so that one
``ROLLUP`` over the turn columns groups all prefixes of all blocks together;
``grouping_id`` tells how many turns a group's prefix has.  A second ROLLUP over
the nodes sums each subtree inside its block.  What lies in later blocks is added
up along each conversation beforehand and enters as a row of its own.

Turns are known by 128 bits of role and text, so no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import with_running, written

WIDTH = 4
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
#: What names a node: how many turns lead there, and a hash of them.
NODE = ["depth", "one", "two"]
#: Conversation ids of one node that are hashed as one piece.
PIECE_IDS = 4096


def turn_ids(turns: DataFrame, role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``turns`` without role and text but with ``turn_id``, which equal turns
    share; NULL counts as empty.  It also holds the text's number of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    found = F.struct(F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
                     F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    return turns.withColumn("turn_id", found).drop(*({role_col, text_col} - {"turn_id"}))


def _placed(turn: Column, at: Column) -> dict[str, Column]:
    """What a turn at this place adds to the hash of a prefix; 0 without a turn."""
    return {"one": F.when(turn.isNull(), F.lit(0)).otherwise(F.xxhash64(turn["one"], turn["two"], at)),
            "two": F.when(turn.isNull(), F.lit(0)).otherwise(F.xxhash64(at, turn["two"], turn["one"]))}


def _xor(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total.bitwiseXOR(column)
    return total


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row (conv, size, block, one, two, upto_one, upto_two, turn columns) per
    WIDTH turns; ``one`` and ``two`` hash the turns before the block, ``upto``
    also those inside."""
    ordered = with_running(turns, ["conv"], [F.col("turn"), F.col("turn_id")], {"at": (F.sum, F.lit(1))})
    slot = (F.col("at") - 1) % WIDTH
    blocks = (ordered.groupBy("conv", F.expr(f"(at - 1) div {WIDTH}").alias("block"))
              .agg(F.max("at_all").alias("size"), *(F.max(F.when(slot == i, F.col("turn_id"))).alias(name) for i, name in enumerate(TURNS))))
    silent = conversations.join(turns.select("conv").distinct(), "conv", "left_anti").distinct()
    blocks = blocks.unionByName(silent.select("conv", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("size")), allowMissingColumns=True)
    own = [_placed(F.col(name), F.col("block") * WIDTH + i) for i, name in enumerate(TURNS)]
    blocks = blocks.withColumns({f"own_{x}": _xor([turn[x] for turn in own]) for x in ("one", "two")})
    blocks = with_running(blocks, ["conv"], [F.col("block")], {f"upto_{x}": (F.bit_xor, F.col(f"own_{x}")) for x in ("one", "two")})
    before = {x: F.col(f"upto_{x}").bitwiseXOR(F.col(f"own_{x}")) for x in ("one", "two")}
    return written(blocks.withColumns(before).select("conv", "size", "block", "one", "two", "upto_one", "upto_two", *TURNS), "turn-blocks")


def _prefixes(rows: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the rows that begin with each prefix, with the names of its
    node and of the node above (``up_one``, ``up_two``)."""
    turns = ", ".join(TURNS)
    found = rows.sparkSession.sql(f"""
        SELECT block, one, two, {turns}, {WIDTH} - bit_count(grouping_id()) AS inside, {totals}
        FROM {{rows}} GROUP BY block, one, two, ROLLUP({turns})""", rows=rows)
    turn = [F.col(name) for name in TURNS]
    # A conversation that ends inside a block has no longer prefixes; a block's beginning is a node of the block before.
    real = F.when(F.col("inside") == 0, F.col("block") == 0).otherwise(F.array(*(x.isNotNull() for x in turn))[F.greatest(F.col("inside") - 1, F.lit(0))])
    added = [_placed(x, F.col("block") * WIDTH + i) for i, x in enumerate(turn)]
    names = {x: _xor([F.col(x), *(add[x] for add in added)]) for x in ("one", "two")}
    above = {f"up_{x}": _xor([F.col(x), *(F.when(F.col("inside") > i + 1, add[x]).otherwise(F.lit(0)) for i, add in enumerate(added))]) for x in ("one", "two")}
    return (found.filter(real).withColumns({"begin": F.struct("one", "two"), "depth": F.col("block") * WIDTH + F.col("inside"), **above, **names}))


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversation ids in order, comma-joined, in pieces that begin with the
    piece's first id; rows come sorted by node and id."""
    node, ids = None, []

    def piece() -> pa.RecordBatch:
        rows = [{**dict(zip(NODE, node)), "first": ids[0], "piece": ",".join(map(str, ids))}] if ids else []
        return pa.RecordBatch.from_pylist(rows, pa.schema([*((x, pa.int64()) for x in [*NODE, "first"]), ("piece", pa.string())]))

    for batch in batches:
        for *now, own in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if now != node or len(ids) == PIECE_IDS:
                yield piece()
                node, ids = now, []
            ids.append(own)
    yield piece()


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its pieces, which come in order."""
    node, state = None, hashlib.sha256()

    def digest() -> pa.RecordBatch:
        rows = [{**dict(zip(NODE, node)), "ends_sha256": state.hexdigest()}] if node else []
        return pa.RecordBatch.from_pylist(rows, pa.schema([*((x, pa.int64()) for x in NODE), ("ends_sha256", pa.string())]))

    for batch in batches:
        for *now, piece in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
            if now != node:
                yield digest()
                node, state = now, hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece.encode())
    yield digest()


def _ends(blocks: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node.  The ids of a
    node may fill many tasks; only joined pieces of them come together."""
    ends = blocks.filter(F.col("size") <= (F.col("block") + 1) * WIDTH).select(F.col("size").alias("depth"), F.col("upto_one").alias("one"), F.col("upto_two").alias("two"), "conv")
    pieces = (ends.repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv")
              .mapInArrow(_join_pieces, "depth long, one long, two long, first long, piece string"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(_hash_pieces, "depth long, one long, two long, ends_sha256 string"))


def _later_blocks(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each block that its conversation goes on after: what the later nodes
    add that this conversation stands for, being the smallest of their members."""
    long = blocks.filter(F.col("size") > WIDTH)
    owned = nodes.groupBy(F.col("conv_id").alias("conv"), "block").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    own = {x: F.coalesce(F.col(x), F.lit(0)) for x in ("saved", "leaf")}
    added = long.join(owned, ["conv", "block"], "left").withColumns(own).withColumnsRenamed({"saved": "own_saved", "leaf": "own_leaf"})
    later = with_running(added, ["conv"], [-F.col("block")], {x: (F.sum, F.col(f"own_{x}")) for x in ("saved", "leaf")})
    return (later.filter(F.col("size") > (F.col("block") + 1) * WIDTH)
            .select("block", "one", "two", *TURNS, (F.col("saved") - F.col("own_saved")).alias("saved"), (F.col("leaf") - F.col("own_leaf")).alias("leaf")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row per different beginning of the conversations, from the empty one.

    ``turns`` has a ``turn_id`` as ``turn_ids`` gives it.  A conversation's turns
    are ordered by ``turn_col``, NULL first, and equal ones by their id; each row
    is a turn, repeated rows too.  Rows without a conversation take no part.
    ``conversations`` may name conversations that have no turns.

    Of each node: ``conv_id``, the smallest conversation that begins so; ``depth``,
    its number of turns; ``parent_conv_id``, the ``conv_id`` of the node above;
    ``n_convs`` that begin so; ``n_children``; ``n_leaves``, nodes without
    children in its subtree; ``saved_tokens``, what the subtree saves if each node
    is read once and not once for every conversation, in words; ``ends_sha256``,
    over the ids of the conversations that end there, ascending and comma-joined.
    A node is its own subtree's top.  Without conversations there are no nodes.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), "turn_id").filter("conv is not null")
    named = rows.select("conv") if conversations is None else conversations.select(F.col(conv_col).cast("long").alias("conv")).filter("conv is not null")
    blocks = _blocks(rows, named)
    nodes = _prefixes(blocks, "count(*) AS n_convs, min(conv) AS conv_id")
    last = F.coalesce(*(F.col(name) for name in reversed(TURNS)))
    nodes = written(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.coalesce(last["words"], F.lit(0))), "trie-nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                    .withColumn("leaf", (F.col("n_children") == 0).cast("long")), "trie-children")
    values = nodes.select("block", "begin.*", *TURNS, "saved", "leaf").unionByName(_later_blocks(blocks, nodes))
    subtrees = _prefixes(values, "sum(saved) AS saved_tokens, sum(leaf) AS n_leaves").select(*NODE, "saved_tokens", "n_leaves")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtrees, NODE).join(_ends(blocks), NODE, "left").join(parents, ["depth", "up_one", "up_two"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
