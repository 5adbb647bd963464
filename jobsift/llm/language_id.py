"""Language identification by multinomial naive Bayes over character n-grams.

A text is lower-cased, everything that is neither a letter nor beyond ASCII
counts as a blank, and its n-grams of one to four characters are hashed into a
fixed number of buckets.  Training counts the buckets of every labelled text,
summed per task before the shuffle.  The model is a matrix of log probabilities
with one row per language; it does not grow with the corpus and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import with_fields

BUCKETS = 1 << 15
LONGEST = 4
#: Characters that are counted or scored together; longer texts are cut.
PIECE_CHARS = 1 << 18
#: The model learns from at most about this many labelled rows, chosen by a hash.
TRAINING_ROWS = 50_000
UNKNOWN = "und"

_FACTOR = 0x9E3779B1
_PLAIN = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)
PREDICTION = "struct<lang_pred: string, score: double, surprise: double>"
#: Texts that are scored together.
ROWS = 256


def ngrams(parts: list[str]) -> np.ndarray:
    """Bucket of the n-gram that ends at each character of the joined parts;
    one row for each n.  The text before the first part counts as blank."""
    chars = np.frombuffer("".join(["   ", *parts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 128, _PLAIN[np.minimum(chars, 127)], chars)
    rows, value = np.empty((LONGEST, len(chars)), np.int64), np.zeros(len(chars), np.uint32)
    for n in range(LONGEST):
        value[n:] += chars[:len(chars) - n] * np.uint32(pow(_FACTOR, n + 1, 1 << 32))
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(n * 0x27D4EB2F & 0xFFFFFFFF)
        rows[n] = mixed >> np.uint32(33 - BUCKETS.bit_length())
    return rows[:, LONGEST - 1:]


def pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """The lower-cased texts in runs of about PIECE_CHARS, each part with the
    position of its text.  Parts end with enough blanks that no n-gram holds
    letters of two."""
    at, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for j in range(0, len(text), PIECE_CHARS):
            at.append(i)
            parts.append(text[j:j + PIECE_CHARS].lower() + "   ")
            size += len(parts[-1])
            if size >= PIECE_CHARS:
                yield at, parts
                at, parts, size = [], [], 0
    if parts:
        yield at, parts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for at, parts in pieces(texts):
            found, ends = ngrams(parts), np.cumsum([0, *map(len, parts)])
            for i, a, b in zip(at, ends[:-1], ends[1:]):
                total = counts.setdefault(langs[i], np.zeros(BUCKETS, np.int64))
                total += np.bincount(found[:, a:b].ravel(), minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(total[used])], ["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each bucket (row) in each language (column)."""

    langs: list[str]
    weights: np.ndarray
    #: Mean log probability of an n-gram in a text of each language, and its
    #: standard deviation.
    usual: np.ndarray
    spread: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the likeliest language, its probability and how much less
        likely than usual the text's n-grams are in it."""
        totals, sizes = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for at, parts in pieces(texts):
            lengths = list(map(len, parts))
            np.add.at(sizes, at, LONGEST * np.array(lengths))
            begins = np.cumsum([0, *lengths[:-1]])
            for row in ngrams(parts):
                np.add.at(totals, at, np.add.reduceat(self.weights[row], begins, axis=0, dtype=np.float64))
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        rows = np.arange(len(texts))
        surprise = (self.usual[best] - totals[rows, best] / np.maximum(sizes, 1)) / self.spread[best]
        return best, odds[rows, best] / odds.sum(axis=1), surprise


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the rows that have a text and a language.

    Beyond ``max_rows`` such rows, each takes part with a chance that leaves
    about that many; the choice depends on the text alone.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    share = min(1.0, max_rows / max(rows.count(), 1))
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = rows.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[found["bucket"], found["lang"].map(langs.index)] = found["n"]
    totals = counts.sum(axis=0)
    weights = np.log(counts + 0.5) - np.log(totals + 0.5 * BUCKETS)
    share = counts / np.maximum(totals, 1)
    usual = (share * weights).sum(axis=0)
    return LanguageModel(langs, weights.astype(np.float32), usual, np.sqrt((share * (weights - usual) ** 2).sum(axis=0)))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``surprise``; columns of these
    names are replaced.

    ``score`` is the probability of the language, from 0 to 1, if the text is in
    one that the model knows.  ``surprise`` tells whether it is: how many standard
    deviations of an n-gram's log probability the text's mean lies below that of
    the labelled texts.  Whole texts are scored.  A text that is NULL or has no
    letter is ``und`` with score 0 and no surprise, as is every text if the model
    knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [shared.value.predict([x or "" for x in batch[i:i + ROWS].to_pylist()]) for i in range(0, len(batch), ROWS)]
            best, score, surprise = (np.concatenate(x) for x in zip(*parts))
            langs = pa.array(shared.value.langs, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([langs, pa.array(score), pa.array(surprise)], ["lang_pred", "score", "surprise"])

    text = F.col(text_col).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("surprise"))
    known = F.when(text.rlike(r"\p{L}"), predicted.asNondeterministic()(text)).otherwise(unknown) if model.langs else unknown
    return with_fields(docs, known, ["lang_pred", "score", "surprise"])
