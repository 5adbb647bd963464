"""Which keywords postings ask for together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import reliable_checkpoint


def related_keywords(keywords: DataFrame, percent: int = 1) -> DataFrame:
    """(keyword, related, together, confidence, lift) of keywords that at least
    ``percent`` percent of all postings hold together, in both directions.

    ``keywords`` has one row (job_ID, keywords) per posting.  Pairs are built only
    from keywords that are common enough by themselves.  There are at most
    100 / ``percent`` times as many of them as an average posting has keywords,
    however many postings there are, so they fit every task.
    """
    held = reliable_checkpoint(keywords.select("job_ID", F.array_remove(F.array_distinct("keywords"), "").alias("keywords")))
    total = held.count()

    def common(n: str):
        return F.col(n) * 100 >= F.lit(total * percent)

    counts = reliable_checkpoint(held.select(F.explode("keywords").alias("keyword")).groupBy("keyword")
                                 .agg(F.count("*").alias("n")).filter(common("n"))
                                 .withColumn("id", F.xxhash64("keyword")))
    ids = (held.select("job_ID", F.explode("keywords").alias("keyword")).join(F.broadcast(counts), "keyword")
           .groupBy("job_ID").agg(F.collect_list("id").alias("ids")))
    pairs = (ids.select("ids", F.explode("ids").alias("a")).select("a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("together")).filter(common("together")))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"), "together").select("x.*", "together")
    one = counts.select(F.col("id").alias("a"), "keyword", F.col("n").alias("n_a"))
    other = counts.select(F.col("id").alias("b"), F.col("keyword").alias("related"), F.col("n").alias("n_b"))
    return both.join(F.broadcast(one), "a").join(F.broadcast(other), "b").select(
        "keyword", "related", "together", (F.col("together") / F.col("n_a")).alias("confidence"),
        # In this order both directions round alike.
        (F.col("together") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"))
