"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.  Times are UTC, whatever the session
    was started with."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_row_count(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it has at most ``limit`` rows, else None.

    Reads at most ``limit + 1`` rows, so it is a cheap size check before a
    table is broadcast or inlined into a plan.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


# Largest dimension table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only when it holds at most ``max_rows`` rows;
    a larger table is returned unhinted, so the planner shuffles it instead."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if bounded_row_count(df, max_rows) is not None else df
