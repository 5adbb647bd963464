"""Joins of tables in which a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows is joined by broadcast, so at
#: most this many keys are.
HOT_SHARE = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row per ``key`` and
    tells in ``size`` how many rows each key has; ``size`` is dropped.

    Keys that hold more than one row in HOT_SHARE are matched where their rows
    lie, the others after a shuffle, so no task gets all rows of a hot key.
    Both tables are read twice; give ones that are written.
    """
    total = counted.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > total / HOT_SHARE
    hot, others = F.broadcast(counted.filter(is_hot).drop(size)), counted.filter(~is_hot).drop(size)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key))
