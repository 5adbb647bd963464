"""A tagging lexicon learned from hand-tagged sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_lexicon(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, tag, occurrences) of every word of ``lexicon`` and of the tagged
    ``sentences``.

    Words of sentences are lower-cased tokens with a letter a-z; they get their
    most frequent tag, of equally frequent ones the least.  A word of ``lexicon``
    keeps its tag there.  Sentences without a tag for each token are left out.
    """
    pairs = (sentences.filter(F.size("tokens") == F.size("tags"))
             .select(F.explode(F.arrays_zip("tokens", "tags")).alias("x"))
             .select(F.lower("x.tokens").alias("word"), F.col("x.tags").alias("tag"))
             .filter(F.col("tag").isNotNull() & F.col("word").rlike("[a-z]")))
    found = (pairs.groupBy("word", "tag").agg(F.count("*").alias("n"))
             .groupBy("word").agg(F.min(F.struct(-F.col("n"), "tag")).alias("best"), F.sum("n").alias("occurrences")))
    known = lexicon.select("word", F.col("tag").alias("known"))
    return found.join(known, "word", "full").select(
        "word", F.coalesce("known", "best.tag").alias("tag"), F.coalesce("occurrences", F.lit(0)).alias("occurrences"))
