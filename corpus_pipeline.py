"""From crawled documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept.  ``run`` writes each result as Parquet in the shared work folder
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import byte_bpe, language_id, mixing, near_duplicates, queries, repeated_lines
from jobsift.llm.tables import written
from jobsift.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
#: Texts in a language of the labelled documents stay below 0.95, those in others
#: and random letters lie above 1.2.
MOST_LANGUAGE_SURPRISE = 1.2


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that have a recognisable language.

    A text without letters has none, nor one where no language is likelier than
    all others together, nor one whose letters follow each other as in none of them.
    """
    found = language_id.predict(docs, language_id.fit(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE) & (F.col("surprise") <= MOST_LANGUAGE_SURPRISE)
    return found.filter(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete repeated lines; a document of which no text is left goes."""
    found = repeated_lines.drop_repeated_lines(docs)
    left = found.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs).select("doc_id", "component_id").distinct()
    return docs.join(found.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that domains meet their target shares."""
    model = mixing.fit_domains(queries.labelled_domains(spark, data_dir))
    return mixing.sample_by_rate(docs, mixing.document_rates(docs, model, queries.DOMAIN_TARGETS)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids and their number."""
    return byte_bpe.with_tokens(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
