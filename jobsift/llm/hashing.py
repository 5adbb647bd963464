"""Hashes of the words of many texts at once, as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` count as ``a-z``.  A word's hash is a
polynomial over its bytes, so that all words of a batch come out of one
running sum instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)


def _odd(n: int) -> np.ndarray:
    return _RANDOM.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


EXACT_BYTE_VALUE = _odd(256)
BYTE_VALUE = EXACT_BYTE_VALUE.copy()
BYTE_VALUE[ord("A"):ord("Z") + 1] = BYTE_VALUE[ord("a"):ord("z") + 1]
WORD_VALUE = _odd(64)
_BASE = int(_odd(1)[0])
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base modulo 2**64, and their inverses."""
    size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                              for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up, down = _powers[size]
    return up[:n], down[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column in one array, and where each text
    starts (one more entry for the end); NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _hash_piece(data: np.ndarray, breaks: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in ``data``; a word also ends at ``breaks``."""
    inside = ~blank[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[breaks] = True
    first = np.flatnonzero(inside & fresh[:-1])
    over = fresh[1:].copy()
    over[:-1] |= ~inside[1:]
    last = np.flatnonzero(inside & over)
    up, down = powers(len(data))
    total = np.cumsum(BYTE_VALUE[data] * up)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return mix((total[last] - before) * down[first]), first


def word_hashes(data: np.ndarray, starts: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and where each text's words start;
    ``blank`` tells for each byte whether it parts words.

    Works through pieces of about a megabyte that end at a blank, so memory
    follows the words and not a multiple of the bytes.
    """
    hashes, firsts, at = [], [], 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data):
            found = np.flatnonzero(blank[data[end - 4096:end]])
            if len(found):
                end += int(found[-1]) - 4096 + 1
                break
            end += PIECE_BYTES
        end = min(end, len(data))
        breaks = starts[np.searchsorted(starts, at):np.searchsorted(starts, end)] - at
        got, first = _hash_piece(data[at:end], breaks, blank)
        hashes.append(got)
        firsts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), starts)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``words`` consecutive words.

    A text with fewer words gives one hash of all of them; one without words
    gives none.  Texts are hashed in runs of about PIECE_BYTES.
    """
    data, starts = text_bytes(column)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES, side="right")) - 1)
        yield from _shingle_sets(data[starts[at]:starts[upto]], starts[at:upto + 1] - starts[at], words)
        at = upto


def _shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    hashes, starts = word_hashes(data, starts)
    n = max(len(hashes) - words + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs += hashes[i:i + n] * WORD_VALUE[i]
    runs = mix(runs)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= words:
            found = np.sort(runs[a:b - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield mix((hashes[a:b] * WORD_VALUE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
