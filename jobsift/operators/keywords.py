"""Keyword extraction from posting descriptions.

Two physical plans give the same lists:

* ``inline`` (default when the lexicon and stop list are small): both
  dictionaries are size-checked, then embedded in the plan as literals and
  every description is processed by one projection of higher-order
  functions; no shuffle at all.
* ``join``: tokens are exploded, tagged by a join to the lexicon, words by
  a join to the stop list, and the lists regrouped per posting.  Used when a
  dictionary is too large to inline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import keywords as kw
from jobsift.sources.tables import checked_broadcast

# Largest dictionary (rows) embedded into a plan as a literal.  Spark's map
# lookup is a linear scan, so big dictionaries go through joins instead.
INLINE_DICTIONARY_LIMIT = 2_000

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def load_stopwords(stopwords: DataFrame) -> DataFrame:
    """Distinct stop words exactly as stored (no trimming or case folding)."""
    return stopwords.select("word").where(F.col("word").isNotNull()).distinct()


def tokenize(postings: DataFrame, key_cols: Sequence[str] = ("job_ID",),
             text_col: str = "job_description") -> DataFrame:
    """One row per token occurrence: ``key_cols``, ``pos`` (from 0), ``token``."""
    return postings.select(
        *key_cols, F.posexplode(kw.tokens(text_col)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def tag_tokens(token_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag`` to token rows, from the lexicon (looked up on the
    lower-cased token) and the fixed rules of :func:`kw.tag_token`."""
    lex = checked_broadcast(lexicon.select(F.col("word").alias("_lex_word"), F.col("tag").alias("_lex_tag")))
    joined = token_rows.join(lex, F.lower(F.col("token")) == F.col("_lex_word"), "left")
    return joined.withColumn("tag", kw.tag_token(F.col("token"), F.col("_lex_tag"))).drop("_lex_word", "_lex_tag")


def keep_nouns_adjectives(tagged: DataFrame) -> DataFrame:
    """Token rows whose tag starts with N or J."""
    return tagged.filter(kw.is_noun_or_adjective(F.col("tag")))


def _inline_dictionaries(lexicon: DataFrame, stopwords: DataFrame):
    """Collect both dictionaries when each is within the inline limit (one
    bounded read each: at most limit + 1 rows reach the driver)."""
    lex_rows = lexicon.select("word", "tag").limit(INLINE_DICTIONARY_LIMIT + 1).collect()
    if len(lex_rows) > INLINE_DICTIONARY_LIMIT:
        return None
    stop_rows = load_stopwords(stopwords).limit(INLINE_DICTIONARY_LIMIT + 1).collect()
    if len(stop_rows) > INLINE_DICTIONARY_LIMIT:
        return None
    lex = {}
    for row in lex_rows:
        if row["word"] is not None and row["word"] not in lex:
            lex[row["word"]] = row["tag"]
    return lex, sorted(r["word"] for r in stop_rows)


def keywords_expression(text: Column, lexicon: dict[str, str], stopwords: list[str]) -> Column:
    """The keyword list of one description, with literal dictionaries.

    Each token is lower-cased once (into a struct), and the tag rules are
    reduced to the one decision that matters, keep or drop: a lexicon word is
    kept when its tag starts with N or J, any other word unless it has no
    ASCII letter or is a long ``-ly``/``-ed`` word.  Plain alphanumeric
    tokens, the common case, skip the bracket, slash and scrub regexes.
    """
    keep_words = sorted(w for w, t in lexicon.items() if t is not None and t[:1] in ("N", "J"))
    drop_words = sorted(w for w, t in lexicon.items() if not (t is not None and t[:1] in ("N", "J")))
    stop_arr = F.lit(stopwords) if stopwords else _empty_strings()

    def in_list(words: list[str], w: Column) -> Column:
        return F.array_contains(F.lit(words), w) if words else F.lit(False)

    def keep(s: Column) -> Column:
        w = s["w"]
        rule_keep = ~((F.length(w) > 4) & (w.endswith("ly") | w.endswith("ed")))
        by_rules = F.when(in_list(drop_words, w), F.lit(False)).otherwise(rule_keep)
        return w.rlike("[a-zA-Z]") & (in_list(keep_words, w) | by_rules)

    def is_stop(w: Column) -> Column:
        return F.array_contains(stop_arr, w)

    def words(s: Column) -> Column:
        t, w = s["t"], s["w"]
        plain = F.when(is_stop(w), _empty_strings()).otherwise(F.array(w))
        return F.when(t.rlike(r"^[a-zA-Z0-9]+\z"), plain).otherwise(kw.token_keywords(t, is_stop))

    tagged = F.transform(kw.tokens(text), lambda t: F.struct(t.alias("t"), F.lower(t).alias("w")))
    return F.flatten(F.transform(F.filter(tagged, keep), words))


def _keywords_by_join(postings: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                      key_cols: Sequence[str], text_col: str, out_col: str) -> DataFrame:
    keys = list(key_cols)
    tagged = tag_tokens(tokenize(postings, keys, text_col), lexicon)
    kept = keep_nouns_adjectives(tagged)
    stripped = kw.strip_brackets(F.col("token"))
    words = kept.select(
        *keys, "pos",
        stripped.contains("/").alias("_slash"),
        F.when(stripped.contains("/"), kw.split_slashes(stripped))
         .otherwise(kw.scrub_words(stripped)).alias("_words"),
    ).select(*keys, "pos", "_slash", F.posexplode("_words").alias("wpos", "word"))
    stops = checked_broadcast(load_stopwords(stopwords).withColumnRenamed("word", "_stop"))
    kept_words = (words.join(stops, F.col("word") == F.col("_stop"), "left")
                  .filter(F.col("_slash") | F.col("_stop").isNull()))
    lists = kept_words.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "wpos", "word"))).alias("_items"))
    lists = lists.select(*keys, F.transform("_items", lambda s: s["word"]).alias(out_col))
    return (postings.join(lists, keys, "left")
            .withColumn(out_col, F.coalesce(F.col(out_col), _empty_strings())))


def extract_keywords(postings: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                     key_cols: Sequence[str] = ("job_ID",), text_col: str = "job_description",
                     out_col: str = "keywords", plan: str = "auto") -> DataFrame:
    """Add the ordered keyword list (duplicates and empty strings kept) and
    its length ``n_<out_col>`` to every row of ``postings``.

    ``plan`` is ``inline``, ``join`` or ``auto`` (inline when both
    dictionaries fit :data:`INLINE_DICTIONARY_LIMIT`).  ``key_cols`` must
    identify a row of ``postings``; the join plan regroups by them.
    """
    dictionaries = None if plan == "join" else _inline_dictionaries(lexicon, stopwords)
    if plan == "inline" and dictionaries is None:
        raise ValueError("dictionaries exceed the inline limit")
    if dictionaries is not None:
        lex, stops = dictionaries
        out = postings.withColumn(out_col, keywords_expression(F.col(text_col), lex, stops))
    else:
        out = _keywords_by_join(postings, lexicon, stopwords, key_cols, text_col, out_col)
    return out.withColumn(f"n_{out_col}", F.size(out_col).cast("int"))
