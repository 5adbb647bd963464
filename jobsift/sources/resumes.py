"""Uploaded resume files -> lower-case text, one error per unreadable file.

Decoding runs once per resume inside ``mapInPandas`` (Arrow batches), before
any pairing with postings.  The default decoder reads the text-showing
operators (``Tj``, ``TJ``, ``'`` and ``"``) of a PDF's page content streams,
uncompressed or Flate-compressed; pass another ``bytes -> str`` function to
use a full PDF library instead.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECODED_SCHEMA = "resume_id long, resume_text string, error string"

_STREAM = re.compile(rb"<<(?P<dict>(?:(?!>>\s*stream).)*?)>>\s*stream\r?\n(?P<body>.*?)\r?\n?endstream", re.S)
# Literal strings may nest balanced parentheses; escapes are handled below.
_TOKEN = re.compile(rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|\[|\]|[A-Za-z'\"*]+|-?\d*\.?\d+|/[^\s/\[\]()<>]+", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
            b"(": b"(", b")": b")", b"\\": b"\\"}


class UnreadableResume(ValueError):
    """The bytes are not a PDF this decoder can read."""


def _literal(raw: bytes) -> bytes:
    body, out, i = raw[1:-1], bytearray(), 0
    while i < len(body):
        ch = body[i:i + 1]
        if ch != b"\\":
            out += ch
            i += 1
            continue
        nxt = body[i + 1:i + 2]
        if nxt in _ESCAPES:
            out += _ESCAPES[nxt]
            i += 2
        elif nxt.isdigit():
            digits = re.match(rb"[0-7]{1,3}", body[i + 1:i + 4]).group(0)
            out.append(int(digits, 8) & 0xFF)
            i += 1 + len(digits)
        elif nxt in (b"\n", b"\r"):
            i += 2 + (nxt == b"\r" and body[i + 2:i + 3] == b"\n")
        else:
            out += nxt
            i += 2
    return bytes(out)


def _shown_text(content: bytes) -> list[str]:
    """Strings drawn by text-showing operators, in content order."""
    pieces: list[str] = []
    operands: list[bytes] = []
    in_array = False
    array_parts: list[bytes] = []
    for m in _TOKEN.finditer(content):
        tok = m.group(0)
        if tok.startswith(b"("):
            (array_parts if in_array else operands).append(_literal(tok))
        elif tok.startswith(b"<"):
            hexed = re.sub(rb"\s", b"", tok[1:-1])
            if len(hexed) % 2:
                hexed += b"0"
            (array_parts if in_array else operands).append(bytes.fromhex(hexed.decode()))
        elif tok == b"[":
            in_array, array_parts = True, []
        elif tok == b"]":
            in_array = False
            operands.append(b"".join(array_parts))
        elif tok in (b"Tj", b"TJ", b"'", b'"'):
            if operands:
                pieces.append(operands[-1].decode("latin-1"))
            operands = []
        elif tok[:1].isalpha():
            operands = []
    return pieces


def decode_pdf_text(data: bytes) -> str:
    """Text drawn on the pages of a simple PDF, pieces joined by spaces."""
    if not data.lstrip()[:5] == b"%PDF-":
        raise UnreadableResume("not a PDF file")
    if b"%%EOF" not in data[-1024:]:
        raise UnreadableResume("truncated PDF file")
    streams = list(_STREAM.finditer(data))
    if not streams:
        raise UnreadableResume("PDF has no content stream")
    pieces: list[str] = []
    for s in streams:
        body = s.group("body")
        if b"/FlateDecode" in s.group("dict"):
            try:
                body = zlib.decompress(body)
            except zlib.error as exc:
                raise UnreadableResume("corrupt compressed stream") from exc
        if b"/Subtype" in s.group("dict") and b"/Image" in s.group("dict"):
            continue
        pieces += _shown_text(body)
    return " ".join(pieces)


def pypdf_text(data: bytes) -> str:
    """Text of every page through ``pypdf`` (which must be installed); pass it as ``decoder``."""
    import io

    import pypdf

    reader = pypdf.PdfReader(io.BytesIO(data))
    return "\n".join(page.extract_text() or "" for page in reader.pages)


def resume_error(content) -> str | None:
    """Reason a file cannot even be decoded (missing or empty), else None."""
    if content is None:
        return "missing"
    if len(content) == 0:
        return "empty"
    return None


def _decoder_fn(decoder: Callable[[bytes], str], strict: bool = False):
    def decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors = [], []
            for content in pdf["content"]:
                reason = resume_error(content)
                if reason is None:
                    try:
                        texts.append(decoder(bytes(content)).lower())
                    except Exception as exc:  # one bad file must not fail the job
                        reason = f"unreadable: {exc}"
                        texts.append(None)
                    errors.append(reason)
                else:
                    texts.append(None)
                    errors.append(reason)
                if strict and reason is not None:
                    raise UnreadableResume(reason)
            yield pd.DataFrame({"resume_id": pdf["resume_id"], "resume_text": texts, "error": errors})
    return decode_batches


def resume_text(resumes: DataFrame, decoder: Callable[[bytes], str] = decode_pdf_text,
                strict: bool = False) -> DataFrame:
    """One row per resume: ``resume_id``, lower-cased ``resume_text`` and
    ``error`` (NULL when the file decoded).  ``strict`` fails the job on the
    first unreadable file instead of reporting it."""
    fn = _decoder_fn(decoder, strict)
    return resumes.select("resume_id", "content").mapInPandas(fn, DECODED_SCHEMA)


def reject_empty_resumes(resumes: DataFrame) -> DataFrame:
    """Resumes whose file is missing (NULL) or empty (zero bytes), with the reason."""
    return resumes.select(
        "resume_id",
        F.when(F.col("content").isNull(), F.lit("missing"))
         .when(F.length("content") == 0, F.lit("empty")).alias("reason"),
    ).filter(F.col("reason").isNotNull())
