"""Review text cleaning and tokenising as Spark SQL expressions.

The cleaning order is fixed: collapse white space, lower-case, strip tags, then
normalise quotes.  Because white space collapses before tags go, 'a <br /> b' ends
with two spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.  No-break and
# ideographic spaces are not white space here.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# '<', one or more characters other than '>', then '>'.
MARKUP_TAG = r"<[^>]+>"
# Curly and angle double quotes: U+201C, U+201D, U+00AB, U+00BB, U+201E, U+201F.
FANCY_DOUBLE_QUOTES = "“”«»„‟"
# Anything that is not a letter, a decimal digit or the plain space U+0020.
SPECIAL_CHARACTER = r"[^\p{L}\p{Nd} ]"
# Runs of two or more Unicode letters, numbers or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Each run of ASCII white space becomes one space; the ends are not trimmed."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE_RUN, " ")


def lowercase_text(c) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def strip_tags(c) -> Column:
    """Deletes every '<...>' span with at least one character inside; entities stay."""
    return F.regexp_replace(_col(c), MARKUP_TAG, "")


def normalize_quotes(c) -> Column:
    """Curly and angle double quotes become '"'; the length is unchanged."""
    return F.translate(_col(c), FANCY_DOUBLE_QUOTES, '"' * len(FANCY_DOUBLE_QUOTES))


def clean_text(c) -> Column:
    """White space, lower case, tags, quotes, in that order."""
    return normalize_quotes(strip_tags(lowercase_text(collapse_whitespace(c))))


def char_count(c) -> Column:
    """Characters (code points)."""
    return F.char_length(_col(c))


def word_count(c) -> Column:
    """Pieces after splitting on single spaces, empty pieces included: spaces + 1."""
    c = _col(c)
    return (F.char_length(c) - F.char_length(F.replace(c, F.lit(" "), F.lit(""))) + 1).cast("int")


def strip_special_chars(c) -> Column:
    """Keeps letters and digits of any script and the plain space; spaces not collapsed."""
    return F.regexp_replace(_col(c), SPECIAL_CHARACTER, "")


def word_tokens(c) -> Column:
    """Lower-cased runs of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_TOKEN), 0)


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by one space."""
    t = _col(tokens)
    return F.when(
        F.size(t) > 1,
        F.zip_with(
            F.slice(t, 1, F.size(t) - 1),
            F.slice(t, 2, F.size(t) - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))


def unigrams_and_bigrams(tokens) -> Column:
    """All unigrams followed by all bigrams of a token array."""
    t = _col(tokens)
    return F.concat(t, bigrams(t))


# SQL text of the same term expression, for a featuriser that must persist with a
# saved model (a SQLTransformer statement).
TERMS_SQL = (
    "SELECT *, concat(tokens, CASE WHEN size(tokens) > 1 THEN "
    "zip_with(slice(tokens, 1, size(tokens) - 1), slice(tokens, 2, size(tokens) - 1), "
    "(a, b) -> concat(a, ' ', b)) ELSE array() END) AS terms FROM "
    "(SELECT *, regexp_extract_all(lower({text}), '[\\\\p{{L}}\\\\p{{N}}_]{{2,}}', 0) AS tokens "
    "FROM __THIS__)"
)
