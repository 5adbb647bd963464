"""Near-duplicate documents by MinHash, banding and connected components.

Two documents are linked when their sets of word shingles overlap in at least
``percent`` per cent of their union.  The steps:

1. one pass over the texts gives each document's set size, a 128-bit digest of
   its set, and the minima of many universal hash functions over the set;
2. documents with equal sets are represented by the smallest id;
3. the minima are cut into bands; of the documents that agree in a band each is
   paired with the first one, never with all others.  Pairs whose signatures
   differ too much are dropped, and such documents are paired anew among
   themselves;
4. the connected components of these candidate pairs hold all links inside.
   Each component's texts meet once, in one group or, above a size limit, in
   pairs of blocks, where links are confirmed on the full sets;
5. the connected components of the confirmed links are the result.

With 64 bands of 8 minima a pair at 80 per cent shares no band in about 8 of a
million cases, and a more similar pair in fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from jobsift.operators.components import connected_components
from jobsift.llm.hashing import mix, shingle_sets, text_bytes
from jobsift.llm.tables import written

BANDS, ROWS = 64, 8
#: Minima of which one byte each is kept to compare two signatures.
SKETCH_BYTES = 128
#: Candidate pairs whose signatures agree in a smaller share are dropped.
LEAST_AGREEMENT = 0.4
#: Bands and agreement find all links of this overlap and more.
LEAST_PERCENT = 80
#: Shingles of one block of a component; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(8)
_FACTOR = _RANDOM.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_TERM = _RANDOM.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)
_BAND_FACTOR = _RANDOM.integers(0, 1 << 62, ROWS // 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set."""
    least = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    room = np.empty((128, len(_FACTOR)), np.uint32)
    for i in range(0, len(values), 128):
        part = room[:len(values[i:i + 128])]
        np.multiply(values[i:i + 128], _FACTOR, out=part)
        part += _TERM
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _sketch(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for i in range(0, batch.num_rows, 2000):
            part = batch.slice(i, 2000)
            size, one, two, bands, sketches = [], [], [], [], []
            for found in shingle_sets(part.column(1), words):
                size.append(len(found))
                one.append(found.sum(dtype=np.uint64))
                two.append(mix(found + np.uint64(1)).sum(dtype=np.uint64))
                if len(found):
                    least = signature(found)
                    bands.append(mix((least.view(np.uint64).reshape(BANDS, -1) * _BAND_FACTOR).sum(axis=1) + numbers).view(np.int64))
                    sketches.append(least[:SKETCH_BYTES].astype(np.uint8).tobytes())
                else:
                    bands.append(np.zeros(0, np.int64))
                    sketches.append(b"")
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(size, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "set_one", "set_two", "bands", "sketch"])


@F.arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of equal bytes of two signatures."""
    rows = [text_bytes(side)[0].reshape(-1, SKETCH_BYTES) for side in (left, right)]
    return pa.array((rows[0] == rows[1]).mean(axis=1))


def _candidate_pairs(sets: DataFrame) -> DataFrame:
    """(first, id) pairs that connect all documents which may be linked."""
    sketches = sets.select("id", "sketch")
    members = sets.select("id", F.explode("bands").alias("bucket"))
    found = None
    while True:
        firsts = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
        members = written(members.join(firsts.drop("last"), "bucket").filter("id > first"), "bucket-members")
        pairs = (members.select("first", "id").distinct()
                 .join(sketches, "id")
                 .join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("first_sketch")), "first")
                 .select("first", "id", (_agreement("sketch", "first_sketch") >= LEAST_AGREEMENT).alias("alike")))
        pairs = written(pairs, "candidate-pairs")
        alike = pairs.filter("alike").select("first", "id")
        found = alike if found is None else found.union(alike)
        unlike = pairs.filter("not alike").select("first", "id")
        if unlike.isEmpty():
            return found
        members = written(members.join(unlike, ["first", "id"], "left_semi").select("id", "bucket"), "members-left")
        sketches = written(sketches.join(members.select("id").distinct(), "id", "left_semi"), "sketches-left")


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(root, member) positions that connect exactly the sets which links of
    at least ``percent`` per cent connect.

    Walks from set to set and compares each with those not reached yet, so
    that a group of copies takes few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    known = np.unique(shingles)
    codes = np.searchsorted(known, shingles).astype(np.int32)
    del shingles
    begins = np.cumsum(sizes) - sizes
    mark = np.zeros(len(known), bool)
    rest, rest_codes, out = np.arange(len(sets)), codes, []
    while len(rest) > 1:
        root = int(rest[0])
        rest, rest_codes, queue = rest[1:], rest_codes[sizes[root]:], [root]
        while queue and len(rest):
            at = queue.pop()
            own = codes[begins[at]:begins[at] + sizes[at]]
            mark[own] = True
            shared = np.add.reduceat(mark[rest_codes], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            mark[own] = False
            near = 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)
            if near.any():
                reached = rest[near].tolist()
                out += [(root, x) for x in reached]
                queue += reached
                rest_codes = rest_codes[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return out


def _confirm(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each group of rows with equal (cluster, left, right); the
    rows come sorted by these and the id, so links lead to the smallest one."""
    key, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        pairs = linked(sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[p[i]] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
        for now, own, found in zip(keys, batch.column(3).to_pylist(), shingle_sets(batch.column(4), words)):
            if now != key:
                yield links()
                key, ids, sets = now, [], []
            # An id that has a text may have a blank one too.
            if len(found):
                ids.append(own)
                sets.append(found)
    yield links()


def _confirmed_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    clusters = connected_components(pairs, "first", "id").withColumnRenamed("component", "cluster").withColumnRenamed("node", "id")
    sized = clusters.join(sets.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("left"), F.greatest(x, "block").alias("right")))
    placed = (clusters.join(blocks, "cluster").withColumn("block", own).withColumn("pair", F.explode(others))
              .select("id", "cluster", "pair.left", "pair.right"))
    keys = ["cluster", "left", "right"]
    return (placed.join(docs, "id").select(*keys, "id", "text").repartition(*keys).sortWithinPartitions(*keys, "id")
            .mapInArrow(lambda batches: _confirm(words, percent, batches), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id) per row of ``docs``.

    ``percent`` is 80 at least, as the bands would miss links of less.

    ``component_id`` is the smallest id reached over links, the own one
    included.  Shingles are ``words`` consecutive words of the lower-cased
    text (A-Z only); a shorter text is one shingle.  A text that is NULL,
    empty or blank has no shingles and no links.  Rows with equal ids count as
    one document with the links of all of them.  A row without an id takes no
    part: its ``component_id`` is NULL.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be between {LEAST_PERCENT} and 100, not {percent}")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = written(docs.mapInArrow(lambda batches: _sketch(words, batches),
                                       "id long, n_shingles long, set_one long, set_two long, bands array<long>, sketch binary"), "sketches")
    same = ["n_shingles", "set_one", "set_two"]
    usable = sketches.filter("n_shingles > 0 and id is not null")
    classes = written(usable.groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")
    sets = usable.join(classes.withColumnRenamed("first", "id"), [*same, "id"], "left_semi").dropDuplicates(["id", *same])
    sets = written(sets.drop("set_one", "set_two"), "distinct-sets")
    links = _confirmed_links(docs, sets, _candidate_pairs(sets), words, percent)
    classed = usable.select("id", *same).join(classes, same)
    several = classed.groupBy("id").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most").drop("most")
    repeated = classed.join(several, "id").filter("first > least").select("least", "first")
    found = connected_components(links.toDF("a", "b").union(repeated), "a", "b")
    return (sketches.select("id", *same).join(classes, same, "left")
            .join(found.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id")))
