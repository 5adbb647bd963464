"""Filtering addresses by rules and, where none fits, by the links between hosts.

Trust spreads from hosts with allowed pages along links, distrust from hosts
with blocked pages against them: who links to a bad host is suspect.  Both are
personalised PageRanks over links between hosts, counted before they are
shuffled.  A host is blocked if distrust makes up more than a given share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.exact_duplicates import LOWER, UPPER
from jobsift.llm.tables import written

LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""
DAMPING = 0.85
MOST_ROUNDS = 50
TOLERANCE = 1e-6


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty if
    the address is NULL or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host_col: Column, path_col: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL.

    A rule is a verdict and a host with the beginning of a path, such as
    ``("block", "example.org/shop/")``.  It fits the host and its subdomains.
    """
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host_col == domain) | host_col.endswith("." + domain)) & path_col.startswith(slash + rest)

    ordered = sorted(rules, key=lambda x: (-len(x[1]), x[1], x[0]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in ordered),
                      F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target, n): how often pages of one host link to another host."""
    links = F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))
    target = host(F.regexp_replace(F.col("link"), "^//", "http://"))
    return (pages.select(host(F.col(url_col)).alias("source"), F.explode(links).alias("link")).select("source", target.alias("target"))
            .filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score): personalised PageRank of each kind of seed.

    ``links`` are (kind, source, target, n), ``seeds`` (kind, host, n).  Stops
    when no host is new and all scores together move by no more than TOLERANCE,
    or after MOST_ROUNDS.
    """
    share = lambda rows, *keys: rows.join(rows.groupBy(*keys).agg(F.sum("n").alias("total")), [*keys]).withColumn("share", F.col("n") / F.col("total")).drop("n", "total")
    links = written(share(links, "kind", "source"), "host-links")
    start = written(share(seeds, "kind").select("kind", "host", (F.col("share") * (1 - DAMPING)).alias("score")), "host-seeds")
    scores = start
    for _ in range(MOST_ROUNDS):
        passed = (scores.withColumnRenamed("host", "source").join(links, ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")))
        new = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        new = written(new.join(scores.withColumnRenamed("score", "old"), ["kind", "host"], "left").withColumn("moved", F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))), "host-scores")
        scores = new.drop("moved", "old")
        moved, reached = new.agg(F.sum("moved"), F.count_if(F.col("old").isNull())).first()
        if not reached and (moved or 0.0) <= TOLERANCE:
            break
    return scores


def judge(pages: DataFrame, rules: list[tuple[str, str]], most_distrust: float = 0.5, url_col: str = "url", html_col: str = "html", id_col: str = "page_id") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The verdict is ``allow`` or ``block``: that of the longest fitting rule, else
    that of the host, which is blocked if distrust exceeds ``most_distrust`` of
    its trust and distrust together.  A host that neither reaches is allowed, as
    is a page without a host.
    """
    url = F.col(url_col).cast("string")
    placed = pages.select(F.col(id_col), host(url).alias("host"), path(url).alias("path"))
    placed = placed.withColumn("found", rule_for(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust")
    seeds = placed.filter("found is not null and host <> ''").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("n"))
    links = written(host_links(pages.select(url.alias("url"), F.col(html_col).cast("string").alias("html"))), "links-between-hosts")
    both = (links.select(F.lit("trust").alias("kind"), "source", "target", "n")
            .union(links.select(F.lit("distrust"), F.col("target"), F.col("source"), F.col("n"))))
    scores = spread(both, seeds).groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))
    blocked = scores.filter(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("by_links"))
    return (placed.join(blocked, "host", "left")
            .select(id_col, "host", "path", "found.rule", F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict")))
