"""Document rates and the stages of the pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobsift.llm import mixing


def made_up_domains(n=400):
    """Made-up texts with words of one of three domains, some of two."""
    rng = random.Random(8)
    own = {d: [f"{d}{i}" for i in range(20)] for d in "abc"}
    rows = []
    for i in range(n):
        domain = rng.choice("aaaaabbc")
        texts = own[domain] + (own["a"] if i % 5 == 0 else [])
        rows.append((i, " ".join(rng.choices(texts, k=rng.randint(3, 60))), domain))
    return rows


def test_expected_tokens_meet_the_targets(spark):
    docs = spark.createDataFrame(made_up_domains(), "doc_id long, text string, domain string")
    model = mixing.fit_domains(docs)
    targets = {"a": 0.3, "b": 0.3, "c": 0.4}
    rates = mixing.document_rates(docs, model, targets)
    rows = rates.collect()
    total = sum(r.n_tokens for r in rows)
    assert model.domains == ["a", "b", "c"] and min(r.rate for r in rows) >= 0
    for i, domain in enumerate("abc"):
        assert sum(r.n_tokens * r.rate * r.posteriors[i] for r in rows) == pytest.approx(targets[domain] * total, abs=0.003 * total)
    mixed = mixing.sample_by_rate(docs, rates)
    assert mixed.columns == docs.columns
    copies = dict(mixed.groupBy("doc_id").count().collect())
    assert all(int(r.rate) <= copies.get(r.id, 0) <= int(r.rate) + 1 for r in rows)


def test_mixing_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x y", "a"), (3, "x y", "a"), (None, "z " * 50_000, "b"), (5, "x", None)]
    docs = spark.createDataFrame([(*r, 7.0) for r in rows], "doc_id long, text string, domain string, rate double")
    model = mixing.fit_domains(docs)
    got = mixing.document_rates(docs, model, {"a": 1.0})
    assert got.count() == len(rows) and got.filter("rate is null or rate < 0").count() == 0
    assert mixing.document_rates(docs, model, {}).filter("rate <> 1").count() == 0
    none = docs.limit(0)
    assert mixing.document_rates(none, mixing.fit_domains(none), {"a": 1.0}).collect() == []


def test_pipeline_keeps_columns_and_clean_documents(spark, sf0001):
    docs = first = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "test-stage")
        assert docs.schema == first.schema, name
        if name == "language":
            assert docs.count() == first.filter(F.col("text").rlike(r"\p{L}")).count()
    tokens = corpus_pipeline.encode(spark, docs, sf0001)
    assert 0 < tokens.count() and tokens.filter("n_tokens = 0 and n_chars > 0").count() == 0
