"""Exact duplicates by content hash, with a comparison of the texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with ``A-Z`` lower-cased and nothing else changed; NULL is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def content_hash(text: Column) -> Column:
    """128 bits of the text, as binary."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row (id, keep_id, group_size, text_sha256) per row of ``docs``.

    Rows with equal normalised texts form a group; ``keep_id`` is its
    ``smallest`` or ``largest`` id and ``group_size`` its number of rows.  NULL
    and empty texts are equal.  A row without an id counts in its group but is
    kept only if no row of the group has an id (``keep_id`` is then NULL).
    Repeated rows are returned as often as they occur.

    Groups form on the hash, for which only ids and hashes are shuffled.  Then
    the texts of each group of several are compared: unless the smallest is
    also the largest, different texts share the hash, and the rows with that
    hash are grouped by their whole text instead.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content")).withColumn("hash", hashed(F.col("content")))
    keyed = written(rows.select("id", "hash", F.sha2("content", 256).alias("text_sha256")), "content-hashes")
    members = [best("id").alias("keep_id"), F.count("*").alias("group_size")]
    groups = written(keyed.groupBy("hash").agg(*members), "content-groups")
    clashes = written(rows.join(groups.filter("group_size > 1").select("hash"), "hash", "left_semi")
                      .groupBy("hash").agg(F.min("content").alias("least"), F.max("content").alias("most"))
                      .filter("least <> most").select("hash"), "hash-clashes")
    found = keyed.join(groups, "hash")
    if not clashes.isEmpty():
        clashing = rows.join(clashes, "hash", "left_semi").withColumn("text_sha256", F.sha2("content", 256))
        apart = clashing.join(clashing.groupBy("content").agg(*members), "content")
        found = found.join(clashes, "hash", "left_anti").unionByName(apart.drop("content"))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", "text_sha256")
