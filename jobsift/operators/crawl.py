"""Crawl planning and crawl yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import schema
from jobsift.functions.text import absolute_link, form_encode

PAGE_STEP = 10


def crawl_plan(targets: DataFrame, base: str = schema.DEFAULT_SEARCH_BASE) -> DataFrame:
    """One search request per enabled target and result page.

    ``start`` runs 0, 10, ..., 10 * (num_pages - 1); targets with NULL or
    fewer than one page, or disabled, give no rows.  Terms and places are
    form-encoded into the URL and kept unchanged in the columns.
    """
    usable = targets.filter(F.coalesce(F.col("enabled"), F.lit(False)) & (F.col("num_pages") >= 1))
    starts = F.sequence(F.lit(0), (F.col("num_pages") - 1) * PAGE_STEP, F.lit(PAGE_STEP))
    planned = usable.select("target_id", F.col("search_term").alias("category"), "search_location",
                            F.explode(starts).alias("start")).withColumn("start", F.col("start").cast("int"))
    url = F.concat(F.lit(base + "?q="), form_encode("category"), F.lit("&l="),
                   form_encode("search_location"), F.lit("&sort=date&start="), F.col("start").cast("string"))
    return planned.withColumn("url", url)


def detail_fetch_plan(cards: DataFrame, detail_pages: DataFrame, store: DataFrame,
                      link_prefix: str = schema.DEFAULT_LINK_PREFIX) -> DataFrame:
    """Posting pages still to fetch: relative links without a saved page, shown
    by at least one card whose posting is not stored.

    One row per link, with the last time a card showed it.  Links and ids are
    compared exactly; cards without an id make no link due.  Cards are reduced
    to one row per link and id before the joins.
    """
    shown = (cards.filter(F.col("job_link").startswith("/"))
             .groupBy("job_link", "job_ID").agg(F.max("timeScraped").alias("last_seen"))
             .join(detail_pages.select("job_link"), "job_link", "left_anti"))
    stored = store.select("job_ID", F.lit(True).alias("stored"))
    is_new = (F.col("job_ID") != "") & F.col("stored").isNull()
    return (shown.join(stored, "job_ID", "left").groupBy("job_link")
            .agg(F.max("last_seen").alias("last_seen"), F.max(is_new).alias("due")).filter("due")
            .select("job_link", absolute_link("job_link", link_prefix).alias("url"), "last_seen"))


def crawl_yield(targets: DataFrame, pages: DataFrame, cards: DataFrame, store: DataFrame) -> DataFrame:
    """Per crawl target: pages, cards, distinct card ids, cards with a
    description and distinct ids not yet stored (zeros without pages).

    ``cards`` are card rows with ``page_id``, ``job_ID`` and
    ``job_description`` ('' when none was found).
    """
    page_target = pages.select("page_id", "target_id")
    page_counts = page_target.groupBy("target_id").agg(F.count(F.lit(1)).alias("pages"))
    card_rows = cards.join(page_target, "page_id")
    card_counts = card_rows.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("job_description") != "").alias("with_description"))
    ids = (card_rows.filter(F.coalesce(F.col("job_ID"), F.lit("")) != "")
           .select("target_id", "job_ID").distinct())
    stored = store.select(F.col("job_ID").alias("_stored")).distinct()
    id_counts = (ids.join(stored, F.col("job_ID") == F.col("_stored"), "left")
                 .groupBy("target_id").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                           F.count_if(F.col("_stored").isNull()).alias("unstored_ids")))
    out = (targets.select("target_id", "search_term", "search_location")
           .join(page_counts, "target_id", "left").join(card_counts, "target_id", "left")
           .join(id_counts, "target_id", "left"))
    counts = ["pages", "cards", "distinct_ids", "with_description", "unstored_ids"]
    return out.select("target_id", "search_term", "search_location",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def crawl_gaps(cards: DataFrame) -> DataFrame:
    """What each capture of a result page adds to the capture before.

    ``cards`` has ``url``, ``fetched_at`` and ``job_ID``, one row per card.  One row
    per url and time with at least one posting: ``previous_at``, the number of
    ``postings``, of ``new_postings`` that no earlier capture shows and of those
    ``kept`` from the capture just before, and whether there is a ``gap``: nothing
    was kept, so postings in between may be lost.
    """
    shown = cards.filter("job_ID <> ''").select("url", "fetched_at", "job_ID").distinct()
    seen = F.lag("fetched_at").over(Window.partitionBy("url", "job_ID").orderBy("fetched_at"))
    # Postings last seen at the latest of these times are kept, if that was the capture before.
    captures = (shown.withColumn("seen", seen).groupBy("url", "fetched_at", "seen").agg(F.count("*").alias("n"))
                .groupBy("url", "fetched_at").agg(F.sum("n").alias("postings"), F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("new_postings"),
                                                  F.max(F.struct("seen", "n")).alias("latest")))
    previous = F.lag("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at"))
    kept = F.when(F.col("latest.seen") == F.col("previous_at"), F.col("latest.n")).otherwise(0)
    return (captures.withColumn("previous_at", previous).withColumn("kept", kept)
            .select("url", "fetched_at", "previous_at", "postings", "new_postings", "kept",
                    (F.col("previous_at").isNotNull() & (F.col("kept") == 0)).alias("gap")))
