"""Row rules that turn staged raw postings into storable postings.

Order matters and follows the ingest job: deduplicate within a batch first
(an invalid survivor is not replaced by another copy), then require fields,
fill defaults, normalise text, strip currency, default and parse the scrape
time, keep relative links; the store's length limits come last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions.text import normalize_text, parse_scrape_time, strip_currency

PARSED_TIME = "_parsed_time"


def _now_literal(now: str) -> Column:
    """The run clock as a UTC timestamp literal."""
    text = now.replace(" ", "T")
    if len(text) == 16:
        text += ":00"
    return F.lit(text + "Z").cast("timestamp")


def survivor_key(parsed_time: Column | None = None) -> Column:
    """Sort key of a raw row within its id group, smallest wins.

    Earliest parsed scrape time first, then the eight other columns and the
    raw time ascending by code point; NULLs last everywhere (each value is
    preceded by its is-NULL flag, and ``false`` sorts first).  The key holds
    all nine raw columns, so the smallest key is the surviving row itself.
    """
    t = parsed_time if parsed_time is not None else parse_scrape_time("timeScraped")
    fields = [t.isNull().alias("t_missing"), t.alias("t")]
    # One text for each pair of fields is planned faster than columns put together, which
    # counts where small batches are cleaned one after the other.
    for c in schema.TEXT_COLUMNS[1:] + ["timeScraped"]:
        fields += [F.expr(f"{c} IS NULL AS {c}__missing"), F.col(c)]
    return F.struct(*fields)


def dedup_postings(raw: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """One row per ``job_ID`` (all NULL ids form one group) within each
    ``partition_cols`` group (e.g. ``batch_id``), survivor chosen by
    :func:`survivor_key`.

    A ``groupBy`` with ``min`` aggregates partially before the shuffle, so an
    id repeated across a third of the rows still costs one row per map task.
    """
    keys = list(partition_cols) + ["job_ID"]
    best = raw.groupBy(*keys).agg(F.min(survivor_key()).alias("_best"))
    return best.select(*keys, *[f"_best.{c}" for c in schema.POSTING_COLUMNS[1:]])


def missing_required(cols: Sequence[str] = schema.REQUIRED_COLUMNS) -> Column:
    """True when any of the required columns is NULL."""
    return F.expr(" OR ".join(f"{c} IS NULL" for c in cols))


def require_fields(df: DataFrame) -> DataFrame:
    """Keep rows whose title, link and company are all non-NULL."""
    return df.filter(~missing_required())


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL location -> ``Unknown``; NULL salary and description -> ``Not provided``."""
    return df.fillna({
        "location": schema.DEFAULT_LOCATION,
        "salary": schema.DEFAULT_SALARY,
        "job_description": schema.DEFAULT_DESCRIPTION,
    })


def normalize_columns(df: DataFrame, cols: Sequence[str] = schema.NORMALISED_COLUMNS) -> DataFrame:
    """Apply :func:`normalize_text` to the given columns."""
    return df.withColumns({c: normalize_text(c) for c in cols})


def strip_salary_currency(df: DataFrame) -> DataFrame:
    return df.withColumn("salary", strip_currency("salary"))


def default_timestamp(df: DataFrame, now: str = schema.DEFAULT_NOW,
                      keep_raw_as: str | None = None) -> DataFrame:
    """NULL scrape time -> ``now``; others parsed (unparseable -> NULL)."""
    out = df
    if keep_raw_as:
        out = out.withColumn(keep_raw_as, F.col("timeScraped"))
    return out.withColumn(
        "timeScraped",
        F.when(F.col("timeScraped").isNull(), _now_literal(now)).otherwise(parse_scrape_time("timeScraped")),
    )


def valid_timestamp(df: DataFrame) -> DataFrame:
    """Keep rows whose raw scrape time is NULL or parses; the column becomes
    the parsed TIMESTAMP (NULL kept)."""
    parsed = parse_scrape_time("timeScraped")
    return (df.withColumn(PARSED_TIME, parsed)
            .filter(F.col("timeScraped").isNull() | F.col(PARSED_TIME).isNotNull())
            .withColumn("timeScraped", F.col(PARSED_TIME)).drop(PARSED_TIME))


def relative_links(df: DataFrame) -> DataFrame:
    """Keep rows whose link starts with ``/`` (case-sensitive, no trimming)."""
    return df.filter(F.col("job_link").startswith("/"))


def bad_link() -> Column:
    return ~F.coalesce(F.col("job_link").startswith("/"), F.lit(False))


def bad_time() -> Column:
    """Raw scrape time present but not parseable."""
    return F.col("timeScraped").isNotNull() & parse_scrape_time("timeScraped").isNull()


def clean_rows(df: DataFrame, now: str = schema.DEFAULT_NOW) -> DataFrame:
    """The row rules of cleaning, without deduplication."""
    return (df.transform(require_fields)
              .transform(fill_defaults)
              .transform(normalize_columns)
              .transform(strip_salary_currency)
              .transform(lambda d: default_timestamp(d, now))
              .filter(F.col("timeScraped").isNotNull())
              .transform(relative_links))


def clean_postings(raw: DataFrame, now: str = schema.DEFAULT_NOW,
                   partition_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate within each ``partition_cols`` group, then apply the row
    rules.  Output: ``partition_cols`` + the nine posting columns with
    ``timeScraped`` as TIMESTAMP."""
    return dedup_postings(raw, partition_cols).transform(lambda d: clean_rows(d, now))


def within_max_lengths(limits: dict[str, int] | None = None) -> Column:
    """True when every column is non-NULL and within its length limit
    (the scrape time measured as text)."""
    limits = limits or schema.MAX_LENGTHS
    values = {c: f"CAST({c} AS STRING)" if c == "timeScraped" else c for c in limits}
    return F.expr(" AND ".join(f"coalesce(length({values[c]}) <= {limit}, false)" for c, limit in limits.items()))


def enforce_max_lengths(df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Drop rows breaking any length limit; NULL values fail their check."""
    return df.filter(within_max_lengths(limits))


def storable_postings(raw: DataFrame, now: str = schema.DEFAULT_NOW,
                      partition_cols: Sequence[str] = ()) -> DataFrame:
    """Cleaned, length-checked rows of each batch (not yet compared with the store)."""
    return clean_postings(raw, now, partition_cols).transform(enforce_max_lengths)
