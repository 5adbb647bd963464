"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import written


def row_key(id_col: str, text_col: str) -> Column:
    """A key that repeated rows share and rows with another id or text do not."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def with_fields(df: DataFrame, found: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``found``, which is computed
    once; columns of these names are replaced and all others stay."""
    packed = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), found.alias("found"))
    return packed.select(*(F.col("row")[c].alias(c) for c in df.columns if c not in names), *(F.col("found")[c].alias(c) for c in names))


def with_running(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """``df`` with running totals over the rows of equal ``keys`` in ``order``.

    ``totals`` names each total, with a function like ``sum`` or ``bit_xor`` and
    what it adds up; ``<name>_all`` is the total of all rows of the key.  The
    rows are dealt out by ranges of keys and order, so one key's rows may fill
    many tasks: each adds up its own range and starts from the sum of the ranges
    before.  Keys must not be NULL.
    """
    ranges = written(df.repartitionByRange(*keys, *order).withColumn("range_", F.spark_partition_id()), "ordered-rows")
    parts = ranges.groupBy(*keys, "range_").agg(*(add(what).alias(name) for name, (add, what) in totals.items()))
    before = Window.partitionBy(*keys).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "range_", *(add(F.col(name)).over(before).alias(f"{name}_before") for name, (add, _) in totals.items()),
                         *(add(F.col(name)).over(Window.partitionBy(*keys)).alias(f"{name}_all") for name, (add, _) in totals.items()))
    inside = Window.partitionBy(*keys, "range_").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranges.withColumns({name: add(what).over(inside) for name, (add, what) in totals.items()}).join(parts, [*keys, "range_"])
    joined = {name: F.when(F.col(f"{name}_before").isNull(), F.col(name)).otherwise(_both(add, F.col(f"{name}_before"), F.col(name)))
              for name, (add, _) in totals.items()}
    return rows.withColumns(joined).drop("range_", *(f"{name}_before" for name in totals))


def _both(add: Callable[[Column], Column], left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right) if add is F.bit_xor else left + right
