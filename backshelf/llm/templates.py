"""Tokenize text in two forms: literal words, and a template with typed slots for the variable parts.

Tokens are runs of letters or of digits; case and punctuation are ignored. In the template, every number, name and
unit becomes a typed placeholder: "Mary Jane ran 1,500 m" and "Bo ran twelve miles" are both "NAME ran NUMBER UNIT".
A name is any capitalised word that is not listed below, so the rule does not depend on sentence boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from backshelf.llm.words import (
    DIGIT,
    classify_characters,
    code_points,
    tokenize_lowercase,
    mix64,
    positions_in_group,
    mark_run_starts,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars euro euros yen rupees usd eur gbp
    percent degree degrees
"""
# English words that often start a sentence and should not be treated as names.
SENTENCE_START_WORDS = """
    a after all also an and are as at before but by can did do does each every for from he her his how i if in is it
    its my no now of on or our she since so some that the their then there these they this those to was we were what
    when where which while who why will with you your
"""


class Tokens(NamedTuple):
    """Parallel arrays in token order: text index, start and end code point offsets, kind and content hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """Token hashes, with each slot's value replaced by the placeholder for its kind."""
        return np.where(
            self.kind == WORD,
            self.value,
            mix64(np.arange(4, dtype=np.uint64))[self.kind],
        )


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal and template tokens. Adjacent parts of a number, name or unit are merged into one slot."""
    lowercased, words = tokenize_lowercase(texts)
    hashes = lowercased.hashes(words.start, words.end)
    offsets = lowercased.offsets[words.row]
    literal = Tokens(
        words.row,
        words.start - offsets,
        words.end - offsets,
        np.full(len(hashes), WORD, np.int8),
        hashes,
    )

    original_chars = code_points(texts).units
    last_idx = words.end - 1
    first_char = original_chars[words.start]
    has_name_ending = (original_chars[last_idx] == lowercased.units[last_idx]) | (
        last_idx == words.start
    )
    kind = np.where(
        (first_char != lowercased.units[words.start]) & has_name_ending,
        NAME,
        literal.kind,
    )
    kind[classify_characters(first_char) == DIGIT] = NUMBER
    lookup_hashes, lookup_kinds = _build_word_kind_lookup()
    lookup_idx = np.searchsorted(lookup_hashes[:-1], hashes)
    kind = np.where(lookup_hashes[lookup_idx] == hashes, lookup_kinds[lookup_idx], kind)

    is_token_start = mark_run_starts(words.row, kind) | (kind == WORD)
    is_token_start[1:] |= words.start[1:] - words.end[:-1] > 1
    token_starts = np.flatnonzero(is_token_start)
    n_parts = np.diff(token_starts, append=len(is_token_start))
    merged_hashes = np.add.reduceat(
        hashes * (2 * positions_in_group(n_parts).view(np.uint64) + 1), token_starts
    )
    end = literal.end[token_starts + n_parts - 1]
    return literal, Tokens(
        words.row[token_starts],
        literal.start[token_starts],
        end,
        kind[token_starts],
        merged_hashes,
    )


def _build_word_kind_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the predefined words and their corresponding kinds."""
    text, words = tokenize_lowercase(
        pa.array([SENTENCE_START_WORDS, NUMBER_WORDS, UNIT_WORDS], pa.large_string())
    )
    hashes = text.hashes(words.start, words.end)
    order = np.argsort(hashes)
    return hashes[order], np.array([WORD, NUMBER, UNIT], np.int8)[words.row[order]]
