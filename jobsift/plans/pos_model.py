"""Part-of-speech tags and a lexicon learned from hand-tagged sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.functions import keywords as kw
from jobsift.operators import lexicon
from jobsift.operators import pos_model as M
from jobsift.sources.store import materialize
from jobsift.sources.tables import read_table


def pos_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the stored descriptions with its tag."""
    texts = read_table(spark, data_dir, "posting_store").select("job_ID", kw.tokens("job_description").alias("tokens"))
    return M.tag_texts(texts, read_table(spark, data_dir, "tagged_sentences"))


def tagger_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given and predicted tags of the hand-tagged sentences, each predicted by
    a model trained on the other four fifths."""
    return M.cross_validated_tags(read_table(spark, data_dir, "tagged_sentences"))


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon with all words of the hand-tagged sentences added, written as a table
    that keyword extraction can read in its place."""
    return materialize(spark, lexicon.build_lexicon(read_table(spark, data_dir, "tagged_sentences"), read_table(spark, data_dir, "lexicon")), "lexicon")


BUILD_LEXICON_SQL = """
WITH pairs AS (SELECT lower(unnest(tokens)) AS word, unnest(tags) AS tag FROM tagged_sentences WHERE len(tokens) = len(tags)),
     counts AS (SELECT word, tag, count(*) AS n FROM pairs WHERE tag IS NOT NULL AND regexp_matches(word, '[a-z]') GROUP BY ALL),
     found AS (SELECT word, sum(n) AS occurrences, first(tag ORDER BY n DESC, tag) AS tag FROM counts GROUP BY word)
SELECT word, coalesce(l.tag, f.tag) AS tag, CAST(coalesce(occurrences, 0) AS BIGINT) AS occurrences FROM found f FULL JOIN lexicon l USING (word)
"""
