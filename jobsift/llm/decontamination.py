"""Finding benchmark texts in documents with an FM-index for each shard.

A shard is a run of documents inside a task.  Its words, as numbers, are sorted
by what follows them (a suffix array), and the words before each form the
Burrows-Wheeler transform, kept as a wavelet tree.  A phrase is searched from
its last word to its first: each step narrows a range of suffixes by two ranks in
the tree, for all phrases at once.  What is left of a range are the phrase's
occurrences.  Only every eighth suffix keeps its position; the others step back
through the tree to one that does.

Words that no phrase has end a *stretch*.  Stretches shorter than the shortest
phrase cannot hold one, so the index leaves them out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.hashing import text_bytes, word_hashes
from jobsift.llm.tables import with_fields, written

#: Bytes of text that are indexed together; a longer text is a shard of its own.
SHARD_BYTES = 4 << 20
SAMPLE_EVERY = 8
#: Bytes of benchmark texts that a task holds at once; more are searched in turn.
BLOCK_BYTES = 16 << 20

#: Words are runs of digits, letters and all characters beyond ASCII.
_PARTS_WORDS = np.ones(256, bool)
_PARTS_WORDS[128:] = False
for _first, _last in ("09", "AZ", "az"):
    _PARTS_WORDS[ord(_first):ord(_last) + 1] = False
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))])


class WaveletTree:
    """Counts how often a symbol occurs before a place.

    Each level holds one bit of the symbols, in the order that sorting by the
    higher bits gives.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self._levels.append((shift, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` leads on the last level; two places differ by how often
        the symbol stands between them."""
        for shift, ones, zeros in self._levels:
            before = ones[at]
            at = np.where(symbols >> shift & 1, zeros + before, at - before)
        return at


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``codes`` in order.

    Doubles the number of codes that decide the order, and sorts only what is
    still tied.  The last code must occur once.
    """
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank, tied, reach = np.empty(len(codes), np.int64), np.arange(len(codes)), 1
    while True:
        firsts = np.flatnonzero(fresh)
        sizes = np.diff(np.append(firsts, len(tied)))
        rank[order[tied]] = np.repeat(tied[firsts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            return order
        at = order[tied]
        key = rank[at] << 32 | rank[at + reach]
        again = np.argsort(key, kind="stable")
        order[tied], key = at[again], key[again]
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        reach *= 2


class FmIndex:
    """Finds phrases in a text of symbols from 1 on; 0 stands between stretches
    and at the end."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        gaps = text == 0
        order = suffix_order(np.where(gaps, np.cumsum(gaps), text + int(gaps.sum())))
        self._before = text[order - 1]
        self._tree = WaveletTree(self._before, n_symbols.bit_length())
        counts = np.bincount(text, minlength=n_symbols + 1)
        symbols = np.arange(n_symbols + 1)
        self._shift = np.cumsum(counts) - counts - self._tree.place(symbols, np.zeros_like(symbols))
        kept = (order % SAMPLE_EVERY == 0) | (self._before == 0)
        self._kept, self._n_kept, self._positions = kept, np.cumsum(kept), order[kept]
        self._size = len(text)

    def _step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._shift[symbols] + self._tree.place(symbols, at)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence.  A phrase is a row of symbols;
        shorter ones have 0 in front."""
        found, low, high = np.arange(len(phrases)), np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[found, column]
            low = np.where(symbol, self._step(symbol, low), low)
            high = np.where(symbol, self._step(symbol, high), high)
            left = low < high
            found, low, high = found[left], low[left], high[left]
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return np.repeat(found, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        out, open_, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self._kept[rows]
            out[open_[known]] = self._positions[self._n_kept[rows[known]] - 1] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self._step(self._before[rows], rows)
            steps += 1
        return out


@dataclass(frozen=True)
class Phrases:
    """What is searched: runs of words as numbers, and the texts that hold them."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    sizes: np.ndarray
    #: Pairs of phrase and number of the text, sorted by phrase.
    phrase: np.ndarray
    text: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], words: int) -> Phrases:
        """Every run of ``words`` words of the texts; a shorter text is one run."""
        hashes, starts = word_hashes(*text_bytes(pa.array(texts, pa.string())), _PARTS_WORDS)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        rows, owners = [np.zeros((0, words), np.int64)], []
        for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            if b > a:
                padded = np.concatenate([np.zeros(max(0, words - b + a), np.int64), numbers[a:b] + 1])
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, words))
                owners += [i] * len(rows[-1])
        symbols, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        order = np.argsort(phrase, kind="stable")
        return cls(vocabulary, symbols, (symbols > 0).sum(axis=1), phrase[order], np.array(owners, np.int64)[order], np.array(ids, object))


def _stretches(symbols: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of known words of at least ``least``, each with a 0 behind
    it, and the place of every symbol."""
    known = np.concatenate([[False], symbols > 0, [False]])
    edge = known[1:] != known[:-1]
    fresh = np.zeros(len(edge), bool)
    fresh[starts] = True
    begins = np.flatnonzero((edge | fresh) & known[1:])
    ends = np.flatnonzero((edge | fresh) & known[:-1])
    long = ends - begins >= least
    begins, sizes = begins[long], (ends - begins)[long] + 1
    places = np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    text = symbols[np.minimum(places, len(symbols) - 1)]
    text[np.cumsum(sizes) - 1] = 0
    return text, places


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """For the texts of a shard: where each text's words start, the merged spans
    of words inside occurrences, and each text's numbers of the phrases' texts."""
    hashes, starts = word_hashes(*text_bytes(texts), _PARTS_WORDS)
    none = np.zeros(0, np.int64)
    if not len(hashes) or not len(phrases.symbols):
        return starts, none, none, [none] * len(texts)
    near = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    text, places = _stretches(np.where(phrases.vocabulary[near] == hashes, near + 1, 0), starts, int(phrases.sizes.min()))
    if not len(text):
        return starts, none, none, [none] * len(texts)
    phrase, at = FmIndex(text, len(phrases.vocabulary)).search(phrases.symbols)
    first = places[at]
    change = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(first + phrases.sizes[phrase], minlength=len(hashes) + 1)
    hit = np.concatenate([[False], np.cumsum(change) > 0])
    fresh = np.zeros(len(hit), bool)
    fresh[starts] = True
    begins = np.flatnonzero(hit[1:] & (~hit[:-1] | fresh[:-1]))
    ends = np.flatnonzero(hit[:-1] & (~hit[1:] | fresh[:len(hit) - 1]))
    document = np.searchsorted(starts, first, side="right") - 1
    pairs = np.unique(np.stack([document, phrase]), axis=1)
    low, high = (np.searchsorted(phrases.phrase, pairs[1], side=side) for side in ("left", "right"))
    counts = high - low
    owners = phrases.text[np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)]
    found = np.unique(np.stack([np.repeat(pairs[0], counts), owners]), axis=1)
    return starts, begins, ends, np.split(found[1], np.searchsorted(found[0], np.arange(1, len(texts))))


def _shards(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows of about SHARD_BYTES, at least one row each."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SHARD_BYTES, side="right")))
        yield texts[at:upto]
        at = upto


def merged(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def _found(shard: pa.Array, phrases: Phrases) -> Iterator[dict]:
    starts, begins, ends, owners = search_shard(shard, phrases)
    bounds = np.searchsorted(begins, starts)
    for i, own in enumerate(owners):
        inside = slice(bounds[i], bounds[i + 1])
        spans = [{"first": a, "last": b} for a, b in zip((begins[inside] - starts[i]).tolist(), (ends[inside] - starts[i] - 1).tolist())]
        yield {"n_words": int(starts[i + 1] - starts[i]), "spans": spans, "items": sorted({x for x in phrases.ids[own] if x is not None})}


def _search(shared: Broadcast, text: Column, earlier: Column) -> Column:
    """What is found in each text, together with what ``earlier`` blocks found."""

    @F.arrow_udf(FOUND)
    def searched(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = [row for shard in _shards(texts) for row in _found(shard, shared.value)]
            for row, before in zip(rows, found.to_pylist()):
                if before:
                    row["spans"] = merged(before["spans"] + row["spans"])
                    row["items"] = sorted({*before["items"], *row["items"]})
            yield pa.array(rows, _FOUND)

    return searched(text, earlier)


def find_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               words: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``; columns of these names
    are replaced.

    A text's words are its runs of digits, letters and characters beyond ASCII;
    ``A-Z`` count as ``a-z``.  An item is found where any ``words`` consecutive
    words of it stand, or all of them if it has fewer.  ``spans`` are the words
    inside occurrences, counted from 0, merged and in order; ``items`` are the ids
    of the found items as strings, sorted.  NULL and empty texts hold no words.
    An item without an id marks words but is not listed, and equal ids are listed
    once.

    The items go to the tasks in blocks of about ``block_bytes`` of text, and
    each block searches all documents.
    """
    items = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text")).filter(F.col("text").isNotNull())
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    found = F.lit(None).cast(FOUND)
    for i in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Phrases.of([r.id for r in rows], [r.text for r in rows], words))
        docs = with_fields(docs, _search(shared, F.col(text_col).cast("string"), found), ["n_words", "spans", "items"])
        if i + 1 < blocks:
            docs, found = written(docs, "searched-documents"), F.struct("n_words", "spans", "items")
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and what stands between them."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            if text and spans:
                words = [m.span() for m in _WORD.finditer(text)]
                bounds = [0, *(x for span in spans for x in (words[span["first"]][0], words[span["last"]][1])), len(text)]
                text = "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            out.append(text)
        return pa.array(out, pa.string())

    return cut(text, spans)
