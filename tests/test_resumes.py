"""Resume decoding on small files built here (made up for the test)."""

from __future__ import annotations

import zlib

from jobsift.sources import resumes as R


def _pdf(content: bytes, flate: bool = False) -> bytes:
    body = zlib.compress(content) if flate else content
    filt = b" /Filter /FlateDecode" if flate else b""
    return (b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
            b"4 0 obj\n<< /Length " + str(len(body)).encode() + filt + b" >>\nstream\n" + body +
            b"\nendstream\nendobj\ntrailer\n<< /Root 1 0 R >>\n%%EOF\n")


def test_single_string_with_escapes():
    data = _pdf(rb"BT /F1 11 Tf 40 780 Td (This is a Test \(SQL\) C\\C++) Tj ET")
    assert R.decode_pdf_text(data) == r"This is a Test (SQL) C\C++"


def test_arrays_octal_and_compressed_streams():
    data = _pdf(rb"BT [(Hel) -20 (lo)] TJ (W\157rld) ' ET", flate=True)
    assert R.decode_pdf_text(data) == "Hello World"


def test_unreadable_files_give_errors(spark):
    rows = [(1, None), (2, b""), (3, b"PK\x03\x04not a pdf"), (4, b"%PDF-1.4\n% truncated"),
            (5, _pdf(rb"BT (Data Engineer) Tj ET"))]
    df = spark.createDataFrame(rows, "resume_id long, content binary")
    got = {r.resume_id: (r.resume_text, r.error) for r in R.resume_text(df).collect()}
    assert got[1] == (None, "missing") and got[2] == (None, "empty")
    assert got[3][0] is None and got[3][1].startswith("unreadable")
    assert got[4][0] is None and got[4][1].startswith("unreadable")
    assert got[5] == ("data engineer", None)
    flagged = {r.resume_id: r.reason for r in R.reject_empty_resumes(df).collect()}
    assert flagged == {1: "missing", 2: "empty"}


def test_strict_mode_fails_the_job(spark):
    import pytest

    df = spark.createDataFrame([(1, b"not a pdf")], "resume_id long, content binary")
    with pytest.raises(Exception):
        R.resume_text(df, strict=True).collect()
