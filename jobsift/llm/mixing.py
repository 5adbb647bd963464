"""Mixing documents so that domains make up given shares of the tokens.

A classifier trained on labelled rows gives each document a probability for
every domain, so a document may belong to several.  Each document then gets a
rate, how often it is to be seen, such that the expected tokens of every domain
match its target.  The rates solve a nonnegative least-squares problem by
projected gradient: a round sums the tokens of each domain at the present rates,
and its only output is one number per domain.  As the rate follows from the
probabilities, which are rounded to DIGITS digits, documents with equal ones are
summed beforehand; the rounds work on that table, which hardly grows with the
corpus.  Everything runs as DataFrame and ``pyspark.ml`` operations in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.tables import row_key, written

FEATURES = 1 << 14
#: The classifier learns from at most about this many labelled rows.
TRAINING_ROWS = 50_000
DIGITS = 3
MOST_ROUNDS = 60
TOLERANCE = 0.002


def words(text: Column) -> Column:
    """The lower-cased words of a text, parted by blanks, tabs and line feeds;
    none if it is NULL or blank."""
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    for mark in "\n\t":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


@dataclass(frozen=True)
class DomainModel:
    """Word counts of labelled texts; knows the domains in a fixed order."""

    domains: list[str]
    bayes: NaiveBayesModel | None

    def posteriors(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``_words`` and ``_posteriors``, one probability for each
        domain; columns of these names are replaced."""
        split = docs.withColumn("_words", words(F.col(text_col)))
        if self.bayes is None:
            return split.withColumn("_posteriors", F.array(*(F.lit(1.0) for _ in self.domains)))
        split = split.withColumn("_row", F.struct(*(c for c in split.columns if c != "_words"))).select("_row", "_words")
        found = self.bayes.transform(_counted(split))
        return found.select("_row.*", "_words", vector_to_array("probability").alias("_posteriors"))


def _counted(split: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="features").transform(split)


def fit_domains(labelled: DataFrame, text_col: str = "text", domain_col: str = "domain", max_rows: int = TRAINING_ROWS) -> DomainModel:
    """Learn the domains' words from rows that have a text and a domain.

    Beyond ``max_rows`` such rows, each takes part with a chance that leaves
    about that many; the choice depends on the text alone.  With fewer than two
    domains there is nothing to tell apart, and every text belongs to the one.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).cast("string").alias("domain"))
    # A filter on each column by itself moves below a join, so that counting the domains shuffles no texts.
    rows = rows.filter(F.col("text").isNotNull() & F.col("domain").isNotNull())
    sizes = {r.domain: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if len(domains) < 2:
        return DomainModel(domains, None)
    if total > max_rows:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    counted = _counted(rows.select(label.cast("double").alias("label"), words(F.col("text")).alias("_words")))
    return DomainModel(domains, NaiveBayes(smoothing=0.5).fit(counted))


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after ``steps``: from 1, each step subtracts the domains'
    corrections weighted by the posteriors, and stops at 0."""
    if not steps:
        return F.lit(1.0)
    change = lambda step: F.aggregate(F.zip_with("posteriors", step, lambda p, x: p * x), F.lit(0.0), lambda total, x: total + x)
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - change(step)))


def document_rates(docs: DataFrame, model: DomainModel, targets: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, id, n_tokens, posteriors, rate) for every row of ``docs``.

    ``targets`` are shares of all tokens by domain; they are scaled to sum to 1,
    and a domain that is not named has target 0.  The mix has as many expected
    tokens as ``docs``.  Tokens are words.  Rates start at 1, and long and short
    documents with equal posteriors get equal rates.  Where the targets cannot be
    met, the rates come as close as least squares allow; without tokens, or
    without a target for any domain, they stay 1.  ``key`` is ``row_key``.
    """
    found = model.posteriors(docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")))
    found = written(found.select("key", "id", F.size("_words").cast("long").alias("n_tokens"), F.transform("_posteriors", lambda p: F.round(p, DIGITS)).alias("posteriors")), "domain-posteriors")
    alike = written(found.groupBy("posteriors").agg(F.sum("n_tokens").alias("n_tokens")), "tokens-by-posteriors")
    asked = [max(0.0, targets.get(domain, 0.0)) for domain in model.domains]
    steps: list[list[float]] = []
    sums = [F.sum(F.col("n_tokens") * F.col("posteriors")[i] * F.col("rate")) for i in range(len(asked))]
    present = alike.withColumn("rate", _rate([])).agg(F.sum("n_tokens"), *sums).first()
    total, sizes = present[0] or 0, [x or 0.0 for x in present[1:]]
    tokens = sizes
    while total and sum(asked) and len(steps) < MOST_ROUNDS:
        apart = [now - total * share / sum(asked) for now, share in zip(tokens, asked)]
        if max(map(abs, apart)) <= TOLERANCE * total:
            break
        steps.append([x / size if size else 0.0 for x, size in zip(apart, sizes)])
        tokens = list(alike.withColumn("rate", _rate(steps)).agg(*sums).first())
    return found.withColumn("rate", _rate(steps))


def sample_by_rate(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each row as often as its rate says.

    A rate of 2.3 gives two copies, and a third with a chance of 0.3; the choice
    depends on the row alone, so it is the same in every run.
    """
    chance = F.pmod(F.xxhash64("key", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    copies = rates.select("key", "rate").dropDuplicates(["key"]).select("key", F.floor(F.col("rate") + chance).cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_col, text_col).alias("key")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
