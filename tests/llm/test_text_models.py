"""Language identification, byte-level BPE and exact duplicates."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from jobsift.llm import byte_bpe, exact_duplicates, language_id


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.vocabulary_path())


def made_up_texts():
    """Made-up texts that mix scripts, marks and white space at random."""
    rng = random.Random(11)
    alphabets = ["abc xyz", "été'll 's'", "日本語。、 ", "12 34.5", " \n\t\r ", "_-!?.,;:", "🙂é   ", "don't we'll I'm"]
    for _ in range(300):
        yield "".join("".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 12))) for _ in range(rng.randint(1, 40)))
    yield from ["", " ", "a" * 5000, " " * 3000, "ab " * 2000, "日" * 3000, "don't" * 500, "x" * 100 + " " * 200 + "y"]


def test_tree_equals_encoding_in_one_go(ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for part in (7, 50, 1000):
        codec = byte_bpe.Codec(ranks, part_chars=part)
        for text in made_up_texts():
            ids = codec.encode(text)
            assert ids.tolist() == whole.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_columns_and_odd_rows(spark):
    rows = [(1, "Hello world", 5), (1, "Hello world", 5), (2, None, None), (None, "", 1), (3, "<|endoftext|>", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = byte_bpe.with_tokens(docs).withColumn("back", byte_bpe.decode(F.col("token_ids"))).collect()
    assert [bytes(r.back).decode() for r in got] == [r[1] or "" for r in rows]
    assert [r.n_tokens for r in got] == [len(r.token_ids) // 4 for r in got]
    assert byte_bpe.with_tokens(docs.limit(0)).collect() == []


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    got = language_id.predict(docs.filter("out"), language_id.fit(docs.filter("not out")))
    right, n = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.98 * n > 0


def test_language_posteriors_do_not_depend_on_the_batch(spark, monkeypatch):
    rows = [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("the end", "en"), (None, "fr"), ("x", None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.langs == ["en", "fr"]
    texts = ["the dog", "et le", "", "the " * 1000]
    together = model.predict(texts)
    assert np.allclose(together, np.hstack([model.predict([x]) for x in texts]))
    assert together[0][:2].tolist() == [0, 1]


def test_language_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "123 !?", "c"), (4, "le chat", None), (4, "le chat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = language_id.fit(spark.createDataFrame([("le chat", "fr"), ("the cat", "en")], "text string, lang string"))
    assert [r.lang_pred for r in language_id.predict(docs, model).collect()] == ["und"] * 3 + ["fr"] * 2
    nothing = language_id.fit(docs.limit(0), lang_col="score")
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


TEXTS = [(5, "Same"), (2, "same"), (9, "SAME"), (3, "Éa"), (4, "éa"), (6, None), (7, ""), (8, "other"), (8, "other"), (None, "other"), (None, "alone"), (1, "x" * 300_000)]


def expected_duplicates(best):
    fold = lambda x: (x or "").translate(str.maketrans(exact_duplicates.UPPER, exact_duplicates.LOWER))
    out = []
    for i, text in TEXTS:
        group = [j for j, other in TEXTS if fold(other) == fold(text)]
        out.append((i, best([j for j in group if j is not None], default=None), len(group), hashlib.sha256(fold(text).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("hashed", [exact_duplicates.content_hash, lambda text: F.length(text).cast("string")])
@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_exact_duplicates_even_if_hashes_collide(spark, hashed, keep, best):
    docs = spark.createDataFrame([(*row, 0) for row in TEXTS], "doc_id long, text string, hash int")
    got = exact_duplicates.exact_duplicates(docs, keep=keep, hashed=hashed).collect()
    assert sorted(map(tuple, got), key=str) == expected_duplicates(best)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).collect() == []


def test_texts_in_unlearned_languages_surprise(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(docs)
    others = ["Это простой текст о погоде и людях", "Tämä on suomenkielinen teksti, jossa puhutaan säästä", "xkq zvbw qqpz jhgf trwq plmk"]
    asked = spark.createDataFrame([(x, "mine") for x in others], "text string, _language string")
    found = language_id.predict(asked, model).collect()
    assert min(r.surprise for r in found) > 1.2 and {r._language for r in found} == {"mine"}
    learned = language_id.predict(docs, model).agg({"surprise": "max"}).first()[0]
    assert learned < 0.95
