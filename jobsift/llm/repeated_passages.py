"""Deleting repeated passages with content-defined chunks.

A gear hash rolls over each text's bytes and ends a chunk where some of its bits
are zero.  Where WINDOW bytes hold no such place, the least hash among them ends
one.  The hash follows from the last 16 bytes only, so a passage is cut alike
wherever it stands, but for a window at either end, and an insertion moves no cut
far behind it.  Chunks with equal digests are the same text; a passage that was
there before shows as a row of chunks that all occur earlier.

Only digests and document ids are shuffled to find repeated chunks.  A
document's repeated digests then meet its text, which is cut into the same
chunks again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.hashing import EXACT_BYTE_VALUE, mix, powers, text_bytes

#: A chunk ends where these bits are zero, after one byte in 32 on average.
CUT_MASK = np.uint32(0b11111 << 11)
#: Any so many bytes hold a chunk's end, unless they repeat themselves.
WINDOW = 64
LONGEST_CHUNK = 1024
#: Words that a row of repeated chunks must hold to be deleted, and chunks, so
#: that no accidental equality of two digests deletes anything.  A row's ends lie
#: up to WINDOW bytes, at the beginning 15 more, inside the passage, so this finds
#: passages of 50 words and more that have at least 15 words between.
LEAST_WORDS, LEAST_CHUNKS = 15, 2
PIECE_BYTES = 1 << 20

_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: the sum of the last 16 bytes' values,
    each shifted by its distance, doubled up from sums over fewer bytes."""
    value = _GEAR[data]
    for shift in (1, 2, 4, 8):
        value[shift:] += value[:-shift].copy() << np.uint32(shift)
    return value


def _over_windows(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``choose`` over every WINDOW neighbouring values, a power of two."""
    shift = 1
    while shift < WINDOW:
        values = choose(values[:-shift], values[shift:])
        shift *= 2
    return values


def _cuts(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a chunk ends after each byte; ``last`` marks the texts' last ones."""
    value = gear_hashes(data)
    value[(value & CUT_MASK == 0) | last] = 0
    value[:-1][(data[1:] & 0xC0) == 0x80] = 0xFFFFFFFF
    if len(value) < WINDOW:
        return value == 0
    least = np.pad(_over_windows(np.minimum, value), WINDOW - 1)
    cut = value == _over_windows(np.maximum, least)
    # Of equal hashes in a text that repeats itself only the first one counts.
    at = np.flatnonzero(cut)
    again = (np.diff(at) < WINDOW) & (value[at[1:]] == value[at[:-1]]) & (value[at[1:]] != 0)
    cut[at[1:][again]] = False
    return cut


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end in texts laid end to end.  No chunk crosses a text's end
    or cuts a character."""
    cut, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    last[starts[starts > 0] - 1] = True
    for i in range(0, len(data), PIECE_BYTES):
        begin, end = max(0, i - 2 * WINDOW - 15), min(len(data), i + PIECE_BYTES)
        upto = min(len(data), end + WINDOW)
        cut[i + 1:end + 1] = _cuts(data[begin:upto], last[begin:upto])[i - begin:end - begin]
    cut[starts] = True
    ends = np.flatnonzero(cut)
    for long in np.flatnonzero(np.diff(ends) > LONGEST_CHUNK):
        cut[ends[long]:ends[long + 1]:LONGEST_CHUNK] = True
    cut[:-1] &= (data & 0xC0) != 0x80
    return np.flatnonzero(cut[1:]) + 1


def digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 bits of each chunk: a polynomial over its bytes."""
    begins = np.concatenate([[0], ends[:-1]])
    sizes = ends - begins
    up, out, at = powers(int(sizes.max()))[0], np.empty(len(ends), np.uint64), 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, begins[at] + PIECE_BYTES)))
        part, first = data[begins[at]:ends[upto - 1]], begins[at:upto] - begins[at]
        out[at:upto] = np.add.reduceat(EXACT_BYTE_VALUE[part] * up[np.arange(len(part)) - np.repeat(first, sizes[at:upto])], first)
        at = upto
    return mix(out + sizes.astype(np.uint64)).view(np.int64)


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            data, starts = text_bytes(part.column(1))
            if len(data):
                ends = chunk_ends(data, starts)
                offsets = pa.array(np.searchsorted(ends, starts, side="right").astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(digests(data, ends)))], ["id", "chunks"])


def without_repeats(text: bytes, repeated: np.ndarray) -> bytes:
    """The text without rows of chunks that are ``repeated`` or stand earlier in
    it, if they are long enough."""
    data = np.frombuffer(text, np.uint8)
    ends = chunk_ends(data, np.array([0, len(data)]))
    chunks = digests(data, ends)
    gone = np.ones(len(chunks), bool)
    gone[np.unique(chunks, return_index=True)[1]] = False
    gone |= np.isin(chunks, repeated)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at, bounds = [], 0, np.concatenate([[0], ends])
    for first, last in edges.reshape(-1, 2):
        begin, end = int(bounds[first]), int(bounds[last])
        if last - first >= LEAST_CHUNKS and len(text[begin:end].split()) >= LEAST_WORDS:
            kept.append(text[at:begin])
            at = end
    return b"".join([*kept, text[at:]])


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    none = np.zeros(0, np.int64)
    for texts, repeated in batches:
        yield pa.array((without_repeats(text.as_py().encode(), found.values.to_numpy() if found.is_valid else none).decode() if text.is_valid and len(text.as_py()) else text.as_py()
                        for text, found in zip(texts, repeated)), pa.string())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages deleted from the text, and
    ``bytes_removed``; a column of this name is replaced.

    Of equal passages the one in the document with the smallest id stays, rows
    without an id being last, and within a document the first.  Passages of 50
    words and more are found if 15 of the words lie more than 80 bytes from either
    end, as in all but texts of very short words or ones that repeat themselves
    within 64 bytes; up to 80 bytes may stay at either end.  Rows with equal ids
    count as one document, and repeated rows are treated alike.  NULL texts stay
    NULL.
    """
    text = F.col(text_col).cast("string")
    last = F.shiftright(F.xxhash64(text), 2).bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 62)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("long"), last).alias("id"), text.alias("text"))
    chunks = (rows.select("id", "text").mapInArrow(_chunk, "id long, chunks array<long>")
              .select("id", F.explode(F.array_distinct("chunks")).alias("chunk")))
    firsts = chunks.groupBy("chunk").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    repeated = chunks.join(firsts, "chunk").filter("id > first").groupBy("id").agg(F.collect_set("chunk").alias("repeated"))
    # What is deleted grows with the corpus, so it is never broadcast.
    text = F.col("row")[text_col].cast("string")
    left = (rows.drop("text").join(repeated.hint("merge"), "id", "left")
            .select("row", F.arrow_udf(_without, "string").asNondeterministic()(text, F.col("repeated")).alias("rest")))
    return left.select(*((F.col("rest") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "bytes_removed"),
                       F.coalesce(F.octet_length(text) - F.octet_length("rest"), F.lit(0)).alias("bytes_removed"))
