"""The operators applied to a folder of tables, with their usual settings.

Each function takes ``(spark, data_dir)`` and reads the whole table it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import byte_bpe, decontamination, exact_duplicates, language_id, mixing, repeated_lines, repeated_passages, url_filter, vector_search
from jobsift.llm import near_duplicates as near
from jobsift.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 per
    cent or more; the smallest id of each group is kept."""
    found = near.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of ``A-Z``; the
    largest id of each group is kept."""
    found = exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, keep_id, group_size, sha256(content) AS text_sha256, doc_id IS NOT DISTINCT FROM keep_id AS kept
FROM (SELECT doc_id, content, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size
      FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
            FROM documents)
      WINDOW same AS (PARTITION BY content))
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out
    quarter."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_id.fit(docs.filter("not held_out"))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the
    bytes they decode to."""
    tokens = byte_bpe.with_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(byte_bpe.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


#: Verdicts by host and beginning of the path.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that stand in an earlier one."""
    return repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))


#: Shares of the tokens that good, poor and toxic texts are to make up.
DOMAIN_TARGETS = {"good": 0.94, "poor": 0.05, "toxic": 0.01}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, domain) of the documents that are labelled.  Labels grow with the
    documents, so they are never broadcast."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels.hint("merge"), "doc_id").select("text", "domain")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is to be seen so that domains make up their target
    shares of the tokens, and its probability for each domain."""
    model = mixing.fit_domains(labelled_domains(spark, data_dir))
    rates = mixing.document_rates(read_table(spark, data_dir, "documents"), model, DOMAIN_TARGETS)
    return rates.select(F.col("id").alias("doc_id"), "n_tokens", "rate", *(F.col("posteriors")[i].alias(name) for i, name in enumerate(model.domains)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, by runs of ten words,
    and in which."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
