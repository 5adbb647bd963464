"""A part-of-speech tagger trained on hand-tagged sentences.

Spark counts how often each word has each tag and how often each tag follows
another; these counts grow with the vocabulary of the hand-tagged sentences, not
with the text to tag.  A word's tag is judged by its own counts, completed by
those of words with the same ending, and by the tag before it (a first-order
hidden Markov model).  Descriptions are tagged many at a time in Arrow batches,
without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<s>"
LONGEST_ENDING = 5
#: Weight of the guess from a word's ending against its own counts.
ENDING_WEIGHT = 0.5
#: Most distinct (word, tag) pairs a model may hold: it is sent to every task.
MOST_WORD_TAGS = 1_000_000
#: Texts that a task tags at a time.
TEXTS_AT_ONCE = 200


class Tagger:
    """Scores of tags for words and for pairs of neighbouring tags.

    ``words`` holds (word, tag, count) and ``steps`` (tag before, tag, count).
    """

    def __init__(self, words: Iterable[tuple[str, str, int]], steps: Iterable[tuple[str, str, int]]):
        words, steps = list(words), list(steps)
        self.tags = sorted({tag for _, tag, _ in words})
        if not self.tags:
            raise ValueError("no tagged sentence to learn from")
        number = {tag: i for i, tag in enumerate(self.tags)}
        size = len(self.tags)
        self.counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size))
        for word, tag, n in words:
            self.counts[word][number[tag]] += n
        self.counts = dict(self.counts)
        self.endings: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size))
        for word, counts in self.counts.items():
            for length in range(min(LONGEST_ENDING, len(word)) + 1):
                self.endings[word[len(word) - length:]] += counts / counts.sum()
        self.endings = dict(self.endings)
        total = sum(self.counts.values()) + 1
        self.share = total / total.sum()
        after = np.zeros((size + 1, size))
        for before, tag, n in steps:
            after[size if before == START else number[before], number[tag]] += n
        after = np.log((after + self.share) / (after.sum(axis=1, keepdims=True) + 1))
        self.first, self.after = after[size], after[:size]

    def word_scores(self, word: str) -> np.ndarray:
        """Log of how much likelier each tag is for ``word`` than in general."""
        guess = self.share
        for length in range(min(LONGEST_ENDING, len(word)) + 1):
            seen = self.endings.get(word[len(word) - length:])
            if seen is None:
                break
            guess = (seen + guess) / (seen.sum() + 1)
        own = self.counts.get(word)
        if own is not None:
            guess = (own + ENDING_WEIGHT * guess) / (own.sum() + ENDING_WEIGHT)
        return np.log(guess) - np.log(self.share)

    def tag(self, sentences: Sequence[Sequence[str | None]]) -> list[list[str]]:
        """The likeliest tags of each sentence."""
        flat = pd.Series([(word or "").lower() for words in sentences for word in words], dtype=object)
        codes, distinct = pd.factorize(flat)
        scores = np.array([self.word_scores(word) for word in distinct]).reshape(-1, len(self.tags))
        paths = best_paths(scores[codes], np.array([len(words) for words in sentences], int), self.first, self.after)
        return [[self.tags[i] for i in path] for path in paths]


def best_paths(scores: np.ndarray, lengths: np.ndarray, first: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """The best path through each sequence (Viterbi), all sequences in step.

    ``scores`` has a row per item, sequence after sequence; ``after[a, b]`` is
    the score of going from a to b.
    """
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    begins, sorted_lengths = begins[order], lengths[order]
    longest = int(sorted_lengths[0]) if len(lengths) else 0
    alive = [int(np.searchsorted(-sorted_lengths, -i, side="left")) for i in range(longest)]
    state = np.zeros((len(lengths), len(first)))
    came_from = []
    for i, n in enumerate(alive):
        if i == 0:
            state[:n] = first + scores[begins[:n]]
            continue
        ways = state[:n, :, None] + after
        came_from.append(ways.argmax(axis=1).astype(np.int16))
        state[:n] = ways.max(axis=1) + scores[begins[:n] + i]
    out = np.zeros(len(scores), np.int64)
    at = state.argmax(axis=1)
    for i in range(longest - 1, -1, -1):
        n = alive[i]
        out[begins[:n] + i] = at[:n]
        if i:
            at[:n] = came_from[i - 1][np.arange(n), at[:n]]
    return np.split(out, np.cumsum(lengths)[:-1]) if len(lengths) else []


def usable_sentences(tagged: DataFrame) -> DataFrame:
    """Sentences that have one tag for each token."""
    return tagged.filter(F.col("tags").isNotNull() & (F.size("tokens") == F.size("tags")))


def train(tagged: DataFrame, folds: int = 0) -> list[Tagger]:
    """Learn from sentences with ``sentence_id``, ``tokens`` and ``tags``.

    One model of all sentences; with ``folds``, one model for each remainder of
    the id, which has not seen the sentences of that remainder.
    """
    fold = F.pmod("sentence_id", F.lit(folds)).cast("int") if folds else F.lit(0)
    rows = usable_sentences(tagged).filter(F.size("tags") > 0).select(fold.alias("fold"), "tokens", "tags")
    word = F.arrays_zip(F.transform("tokens", lambda x: F.coalesce(F.lower(x), F.lit(""))).alias("a"), F.col("tags").alias("b"))
    before = F.concat(F.array(F.lit(START)), F.slice("tags", 1, F.size("tags") - 1))
    step = F.arrays_zip(before.alias("a"), F.col("tags").alias("b"))

    def counted(pairs: Column) -> list:
        counts = (rows.select("fold", F.explode(pairs).alias("pair")).groupBy("fold", F.col("pair")["a"].alias("a"), F.col("pair")["b"].alias("b"))
                  .count().limit(MOST_WORD_TAGS + 1).collect())
        if len(counts) > MOST_WORD_TAGS:
            raise ValueError(f"the tagged sentences have more than {MOST_WORD_TAGS} pairs of word and tag")
        return counts

    words, steps = counted(word), counted(step)
    return [Tagger(*([(r["a"], r["b"], r["count"]) for r in part if not folds or r["fold"] != left_out] for part in (words, steps)))
            for left_out in range(max(folds, 1))]


def _tagged(models: list[Tagger], sentences: pa.Array, numbers: pa.Array) -> pa.Array:
    """The tags of some sentences, each by the model of its number."""
    words, numbers = sentences.to_pylist(), numbers.to_pylist()
    out: list[list[str] | None] = [None] * len(words)
    for number in set(numbers):
        own = [i for i, n in enumerate(numbers) if n == number and words[i] is not None]
        for i, tags in zip(own, models[number].tag([words[i] for i in own])):
            out[i] = tags
    return pa.array(out, pa.list_(pa.string()))


def predicted_tags(models: list[Tagger], tokens: Column, model: Column) -> Column:
    """The tags of an array of tokens by the model of the given number."""
    @F.arrow_udf("array<string>")
    def tag(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sentences, numbers in batches:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.string())), *(
                _tagged(models, sentences.slice(i, TEXTS_AT_ONCE), numbers.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(sentences), TEXTS_AT_ONCE))])

    return tag(tokens, model)


def tag_texts(texts: DataFrame, tagged: DataFrame, key: str = "job_ID") -> DataFrame:
    """One row (key, pos, token, tag) per token of ``texts`` (key, tokens)."""
    found = texts.select(key, "tokens", predicted_tags(train(tagged), F.col("tokens"), F.lit(0)).alias("tags"))
    return (found.select(key, F.posexplode(F.arrays_zip("tokens", "tags")).alias("pos", "found"))
            .select(key, "pos", "found.tokens", "found.tags").toDF(key, "pos", "token", "tag"))


def cross_validated_tags(tagged: DataFrame, folds: int = 5) -> DataFrame:
    """Every token of the hand-tagged sentences with its given tag and the one
    predicted by a model that has not seen the sentence's fold."""
    rows = usable_sentences(tagged)
    fold = F.pmod("sentence_id", F.lit(folds)).cast("int")
    found = rows.select("sentence_id", "tokens", "tags", predicted_tags(train(tagged, folds), F.col("tokens"), fold).alias("predicted"))
    return (found.select("sentence_id", F.posexplode(F.arrays_zip("tokens", "tags", "predicted")).alias("pos", "found"))
            .select("sentence_id", "pos", F.col("found.tokens").alias("token"), F.col("found.tags").alias("tag"), "found.predicted"))
