"""Column expressions for splitting text into fields, tokens and terms."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"
# Whitespace in Java regexes is ASCII-only, so a non-breaking space does not split a token.
TOKEN_PATTERN = r"\S+"
FIELD_SEPARATOR = ":"

# Operators accept a collection of stop words or a DataFrame with a ``word`` column. Expressions require a collection.
StopWords = Collection[str] | DataFrame


def words(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Lowercase the text and extract runs of Unicode letters and numbers, excluding stop words."""
    return drop_words(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), stop_words
    )


def characters(text: Column | str) -> Column:
    """Split the text into code points, including spaces and punctuation."""
    return F.array_remove(F.split(text, ""), "")


def tokens(text: Column | str) -> Column:
    """Tokenize the text on whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def drop_words(terms: Column, stop_words: Collection[str]) -> Column:
    """Remove array elements that exactly match a stop word, preserving order and duplicates."""
    if not stop_words:
        return terms
    return F.filter(terms, lambda term: ~term.isin(*stop_words))


def remove_stop_words(text: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from the text and join the remaining tokens with single spaces."""
    return F.array_join(drop_words(tokens(text), stop_words), " ")


def first_field(line: Column | str) -> Column:
    """Return the text before the first colon, or the whole line if it has none."""
    return F.substring_index(line, FIELD_SEPARATOR, 1)


def last_field(line: Column | str) -> Column:
    """Return the text after the last colon, or the whole line if it has none."""
    return F.substring_index(line, FIELD_SEPARATOR, -1)


def field_count(line: Column | str) -> Column:
    """Count the colon-separated fields, including empty ones."""
    return F.regexp_count(line, F.lit(FIELD_SEPARATOR)) + 1
