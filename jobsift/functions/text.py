"""Scalar text and time functions on posting columns (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive normalisation: a-z, 0-9, the six ASCII whitespace
# characters (space, tab, newline, vertical tab, form feed, return) and . , _ -
NORMALIZE_DELETE_PATTERN = r"[^a-z0-9 \t\n\x0B\f\r.,_-]"

# A scrape time: yyyy-MM-dd, 'T' or one space, HH:mm, optional :ss with an
# optional 1-6 digit fraction.  Calendar validity is checked by the cast.
SCRAPE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case (full Unicode rules) and delete every character outside
    ``a-z 0-9``, ASCII whitespace and ``. , _ -``.  Nothing is inserted or
    trimmed, so ``C++`` becomes ``c`` and ``CI/CD`` becomes ``cicd``."""
    return F.regexp_replace(F.lower(_col(c)), NORMALIZE_DELETE_PATTERN, "")


def strip_currency(c) -> Column:
    """Delete every ``$``; case and spacing are kept."""
    return F.translate(_col(c), "$", "")


def parse_scrape_time(c) -> Column:
    """Parse a scrape time written ``yyyy-MM-dd[T ]HH:mm[:ss[.f{1,6}]]`` as UTC.

    Anything else (other layouts, impossible dates, surrounding blanks)
    gives NULL; NULL stays NULL.  The value is read as UTC whatever the
    session time zone is.
    """
    raw = _col(c)
    iso = F.regexp_replace(raw, " ", "T")
    # The cast needs seconds once a zone designator is attached.
    with_seconds = F.when(F.length(iso) == 16, F.concat(iso, F.lit(":00"))).otherwise(iso)
    parsed = F.concat(with_seconds, F.lit("Z")).try_cast("timestamp")
    return F.when(raw.rlike(SCRAPE_TIME_PATTERN), parsed)


def absolute_link(c, prefix: str) -> Column:
    """Put the site prefix directly before a stored relative link."""
    return F.concat(F.lit(prefix), _col(c))


def format_percentage(c) -> Column:
    """Render a score as the shortest decimal text that reads back as the same
    double (``100.0``, ``33.33333333333333``, ``5.0E-4`` below 0.001);
    ``NaN`` for NULL."""
    return F.coalesce(_col(c).cast("double").cast("string"), F.lit("NaN"))


def form_encode(c) -> Column:
    """``application/x-www-form-urlencoded`` encoding of the UTF-8 bytes."""
    return F.url_encode(_col(c))
