"""Deleting runs of lines that an earlier document, or the same one, has already.

Winnowing finds them: of every window of lines that follow one another the one
with the least hash is a fingerprint, so a run as long as the window holds one
wherever it stands.  Fingerprints that stand in several places are joined with
their positions, and each match is extended to both sides by the runs that hold
it.  A run that stands in an earlier place is deleted.

Only hashes and document keys are shuffled.  A document's repeated hashes then
meet its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.hashing import mix
from jobsift.llm.tables import row_key, written
from jobsift.operators.joins import join_counted

#: Characters of which a blank line may consist.
BLANK = " \t\r\f\v"
_NONE = np.zeros(0, np.int64)


def fingerprints(lines: np.ndarray, window: int) -> np.ndarray:
    """Positions of the lines with the least hash of any ``window`` neighbours;
    of equal ones the last."""
    if len(lines) < window:
        return _NONE
    behind = np.lib.stride_tricks.sliding_window_view(lines, window)[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(behind)) + window - 1 - behind)


def runs(lines: np.ndarray, window: int) -> np.ndarray:
    """A hash of each run of ``window`` lines; of one line its own."""
    if window == 1 or len(lines) < window:
        return lines if window == 1 else _NONE
    total = np.zeros(len(lines) - window + 1, np.uint64)
    for i in range(window):
        total = mix(total + lines.view(np.uint64)[i:i + len(total)])
    return total.view(np.int64)


def extended(lines: np.ndarray, shared: np.ndarray, window: int) -> np.ndarray:
    """The runs that hold a fingerprint of ``shared``."""
    found = runs(lines, window)
    at = fingerprints(lines, window)
    at = at[np.isin(lines[at], shared)]
    begins = (at[:, None] - np.arange(window)).ravel()
    return np.unique(found[np.unique(begins[(begins >= 0) & (begins < len(found))])])


def repeated_lines(lines: np.ndarray, elsewhere: np.ndarray, window: int = 1) -> np.ndarray:
    """Which lines lie in a run that is among those of earlier documents or stands
    earlier in their own."""
    found = runs(lines, window)
    again = np.ones(len(found), bool)
    again[np.unique(found, return_index=True)[1]] = False
    again |= np.isin(found, elsewhere)
    gone = np.zeros(len(lines), bool)
    for i in range(window):
        gone[i:i + len(again)] |= again
    return gone


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    return (x.values.drop_null().to_numpy() if x.is_valid else _NONE for x in column)


def _per_document(find: Callable[[np.ndarray, np.ndarray], np.ndarray], lines: Column, shared: Column) -> Column:
    """The hashes that ``find`` gives for a document's lines and shared hashes."""

    @F.arrow_udf("array<long>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([find(*own) for own in zip(*map(_lists, batch))], pa.list_(pa.int64()))

    return found(lines, shared)


def _gone(window: int, lines: Column, repeated: Column) -> Column:
    """For each document whether each line goes; NULL if all stay."""

    @F.arrow_udf("array<boolean>")
    def gone(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for documents, elsewhere in batches:
            out = []
            for own, hashes, found in zip(documents, _lists(documents), _lists(elsewhere)):
                again = repeated_lines(hashes, found, window)
                if again.any():
                    lost = np.zeros(len(own), bool)
                    lost[own.values.is_valid().to_numpy(zero_copy_only=False)] = again
                    again = lost
                out.append(again if again.any() else None)
            yield pa.array(out, pa.list_(pa.bool_()))

    # Filters on the result would otherwise run it once more.
    return gone.asNondeterministic()(lines, repeated)


def _in_several_places(places: DataFrame, name: str) -> DataFrame:
    """(place, line, first) of the hashes that stand in several documents."""
    places = written(places, name)
    counts = places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n")).filter("first < last")
    return join_counted(places, written(counts.drop("last"), f"repeated-{name}"), "line", "n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 1) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from the text, and
    ``lines_removed``; a column of this name is replaced.

    Every run of at least ``window`` lines that stands somewhere earlier is
    deleted whole; by default every single line.  The first document keeps it,
    and within a document the first place.  Documents are in the order of their
    ids, those without an id last.  Blank lines neither count nor go.  Repeated
    rows are one document and treated alike; NULL texts stay NULL.
    """
    def line_hashes(text: Column) -> Column:
        return F.transform(F.split(text, "\n", -1), lambda x: F.when(F.ltrim(x, F.lit(BLANK)) != "", F.xxhash64(x)))

    text, key = F.col(text_col).cast("string"), row_key(id_col, text_col)
    places = docs.select(F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), key.alias("key")).alias("place"), text.alias("text"))
    lines = line_hashes(F.col("text"))
    prints = F.array_compact(lines) if window == 1 else _per_document(lambda own, _: own[fingerprints(own, window)], lines, F.lit(None).cast("array<long>"))
    found = _in_several_places(places.select("place", F.explode(F.array_distinct(prints)).alias("line")), "lines")
    if window > 1:
        shared = found.groupBy("place").agg(F.collect_set("line").alias("shared"))
        around = _per_document(lambda own, prints: extended(own, prints, window), lines, F.col("shared"))
        found = _in_several_places(places.join(shared.hint("merge"), "place").select("place", F.explode(around).alias("line")), "runs")
    repeated = found.filter("place > first").groupBy(F.col("place.key").alias("key")).agg(F.collect_set("line").alias("repeated"))
    # What is deleted grows with the corpus, so it is never broadcast.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(repeated.hint("merge"), "key", "left")
    text = F.col("row")[text_col].cast("string")
    marked = rows.select("row", _gone(window, line_hashes(text), F.col("repeated")).alias("gone"))
    rest = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.col("gone")[i]), "\n")
    kept = {text_col: F.when(F.col("gone").isNull(), text).otherwise(rest)}
    return marked.select(*(kept.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"),
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size(F.filter("gone", lambda x: x))).alias("lines_removed"))
