"""Per-token keyword rules as Column expressions.

A description is split into tokens by ``TOKEN_PATTERN``; each token gets a
part-of-speech tag; noun and adjective tokens are turned into keyword words:
bracketed annotations are deleted, a token holding ``/`` is split there (parts
kept as written), any other token is scrubbed to lower-case alphanumeric words
and stop words are removed.  Everything here is a built-in expression, so it
runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens: runs of characters other than whitespace and . , ; : ! ? ( ) "
# that may be joined by single periods or commas (node.js, 1,000), or one such
# punctuation character on its own.  \s is the six ASCII whitespace characters.
TOKEN_PATTERN = r'[^\s.,;:!?()"]+(?:[.,][^\s.,;:!?()"]+)*|[.,;:!?()"]'

# From a token's first '[' to its last ']', inclusive.
BRACKETS_PATTERN = r"(?s)\[.*\]"


def tokens(description) -> Column:
    """Ordered array of the description's tokens (empty for NULL)."""
    d = F.col(description) if isinstance(description, str) else description
    return F.coalesce(F.regexp_extract_all(d, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def tag_token(token: Column, lexicon_tag: Column) -> Column:
    """Tag of a token, given the lexicon's tag for its lower-cased form (or NULL).

    First rule wins: no ASCII letter -> CD with a digit else SYM; a lexicon
    word -> its tag; longer than 4 characters ending in ``ly`` -> RB, ending
    in ``ed`` -> VBN; otherwise NN.
    """
    w = F.lower(token)
    long_word = F.length(w) > 4
    return (
        F.when(~w.rlike("[a-zA-Z]"), F.when(w.rlike("[0-9]"), F.lit("CD")).otherwise(F.lit("SYM")))
        .when(lexicon_tag.isNotNull(), lexicon_tag)
        .when(long_word & w.endswith("ly"), F.lit("RB"))
        .when(long_word & w.endswith("ed"), F.lit("VBN"))
        .otherwise(F.lit("NN"))
    )


def is_noun_or_adjective(tag: Column) -> Column:
    """Tags starting with a capital N or J."""
    return tag.startswith("N") | tag.startswith("J")


def strip_brackets(token: Column) -> Column:
    """Delete from the first ``[`` to the last ``]`` when ``]`` follows ``[``."""
    return F.regexp_replace(token, BRACKETS_PATTERN, "")


def split_slashes(stripped: Column) -> Column:
    """Split at every ``/``; empty parts at the end are dropped, the rest kept
    as written (``/a`` -> ``['', 'a']``, ``/`` -> ``[]``)."""
    trimmed = F.regexp_replace(stripped, r"/+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "/"))


def scrub_words(stripped: Column) -> Column:
    """Non-alphanumerics to spaces, trim, lower-case, split at single spaces,
    dropping empty parts only at the end (``a--b`` -> ``['a', '', 'b']``,
    ``***`` -> ``['']``)."""
    cleaned = F.lower(F.trim(F.regexp_replace(stripped, "[^a-zA-Z0-9]", " ")))
    return F.when(cleaned == "", F.array(F.lit(""))).otherwise(F.split(cleaned, " "))


def token_keywords(token: Column, is_stopword) -> Column:
    """Keyword words of one noun/adjective token.

    ``is_stopword`` maps a scrubbed word Column to a boolean Column; slash
    parts are never checked against it.
    """
    stripped = strip_brackets(token)
    return F.when(
        stripped.contains("/"), split_slashes(stripped)
    ).otherwise(F.filter(scrub_words(stripped), lambda w: ~is_stopword(w)))
