"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.session import written


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each (node, near) with the smallest ``near`` of its node.  A node with
    many neighbours costs one row per task before the shuffle of the minimum,
    and its rows may be split over tasks in the join."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least, "node")


def _both_ends(links: DataFrame, one: Column, two: Column) -> DataFrame:
    """Two rows for each link: the structs ``one``, made for its ``node``, and
    ``two``, made for its ``near``."""
    return links.select(F.explode(F.array(one, two)).alias("link")).select("link.*")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of node and neighbours.
    Gives no more rows than ``links`` has."""
    both = _both_ends(links, F.struct("node", "near"), F.struct(F.col("near").alias("node"), F.col("node").alias("near")))
    return (_with_smallest(both).filter("near > node")
            .select(F.col("near").alias("node"), F.least("node", "least").alias("near")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (_both_ends(_with_smallest(links), F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))
            .filter("node > near").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour, or only larger ones."""
    ends = _both_ends(links, F.struct("node", F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
                      F.struct(F.col("near").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not counts.agg(F.max(F.expr("smaller > 1 or smaller + larger > 1"))).first()[0]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``: the component is the
    smallest node that can be reached.

    Alternates the large-star and small-star steps until every link leads
    straight to the smallest node.  ``links`` is computed once.  Links with NULL
    ends are ignored; a node linked only with itself is its own component.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    ends = written(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    alone = ends.filter("node = near").select("node")
    links = ends.filter("node <> near")
    while not _all_stars(links):
        links = written(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("near").alias("node")).union(alone).distinct().join(links.select("node"), "node", "left_anti")
    return links.select("node", F.col("near").alias("component")).union(roots.select("node", F.col("node").alias("component")))
