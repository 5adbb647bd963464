"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is halved until its parts are short; each part is encoded by itself and
neighbours are joined up the tree.  Where two parts meet, a window around the
boundary is encoded anew.  It reaches on both sides to a *stable cut*: a place
where the split pattern always ends one match and begins the next, whatever
stands before or after.  Tokens outside such a window cannot change, because
matches are encoded separately.  While a side has no stable cut within reach
the window grows, up to the whole part.

Token ids are kept packed, as little-endian unsigned 32-bit integers in a
binary column, which is how training jobs read them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: After a letter or digit, white space or one of these marks begins a new match.
STABLE_CUT = re.compile(r"(?<=[^\W_])(?=[ \t\n\r.,;:!?()\"、。，？！])")
PART_CHARS = 16_384
WINDOW_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, part_chars: int = PART_CHARS):
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._part_chars = part_chars
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._sizes = np.array([len(token) for token in self._tokens])

    def _direct(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._part_chars:
            return self._direct(text)
        half = len(text) // 2
        return self._join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        begin, reach = 0, WINDOW_CHARS
        while reach < len(left):
            cuts = [m.start() for m in STABLE_CUT.finditer(left, len(left) - reach)]
            if cuts:
                begin = cuts[0]
                break
            reach *= 2
        cut = STABLE_CUT.search(right, 1)
        end = cut.start() if cut else len(right)
        kept_left = self._tokens_in(left_ids, len(left[:begin].encode()))
        kept_right = self._tokens_in(right_ids, len(right[:end].encode()))
        return np.concatenate([left_ids[:kept_left], self._direct(left[begin:] + right[:end]), right_ids[kept_right:]])

    def _tokens_in(self, ids: np.ndarray, size: int) -> int:
        """How many of the first tokens make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self._sizes[ids]), size, side="right")) if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._part_chars:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def _codec(ranks_path: str, pattern: str) -> Codec:
    return Codec(read_ranks(ranks_path), pattern)


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """Packed token ids of a text column; NULL and empty texts give no tokens.

    ``ranks_path`` is a file that every executor can open, by default the
    multilingual vocabulary in TOKENIZER_DIR.  Special tokens are ordinary text.
    """
    path = ranks_path or vocabulary_path()

    @F.arrow_udf(BinaryType())
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(path, pattern)
        for batch in batches:
            yield pa.array((codec.encode(x.as_py() or "").tobytes() for x in batch), pa.binary())

    return encoded(text)


def decode(ids: Column, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed token ids stand for; NULL gives none."""
    path = ranks_path or vocabulary_path()

    @F.arrow_udf(BinaryType())
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(path, pattern)
        for batch in batches:
            yield pa.array((codec.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch), pa.binary())

    return decoded(ids)


def with_tokens(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens``; columns of these
    names are replaced."""
    return (docs.withColumn("token_ids", encode(F.col(text_col).cast("string"), ranks_path))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))
