"""Expressions for code extraction, keyword matching and tokenization of free text."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    size,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

HASHTAG = r"#[A-Za-z0-9]+"
WORD = r"[\p{L}\p{M}\p{Nd}]+"
PLAIN_WORD = r"(?<![\p{L}\p{M}\p{Nd}])[\p{L}\p{M}]++(?!\p{Nd})"


def first_matching_label(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first matching (condition, label) case, or `default`."""
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(default)
    )


def extract_equipment_code(text: Column | str, pattern: str) -> Column:
    """Extract the first match of `pattern` verbatim, or null if there is none."""
    return regexp_substr(text, lit(pattern))


def classify_keywords(
    text: Column, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """Return the label of the first (keyword, label) rule whose keyword occurs in `text`."""
    return first_matching_label(
        [(text.contains(keyword), label) for keyword, label in rules], default
    )


def recode_values(code: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map codes to new values. Unmapped codes and nulls become `default`."""
    return first_matching_label(
        [(code == old, new) for old, new in mapping.items()], default
    )


def is_none_of(code: Column, values: Sequence[str]) -> Column:
    """Check that `code` is not in `values`. Unlike SQL NOT IN, this returns true for null."""
    return code.isNull() | ~code.isin(list(values))


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Compare ignoring case and outer Unicode whitespace; accents and inner spaces must match."""
    padding = r"\p{IsWhite_Space}*"
    matches = text.rlike(rf"(?iu)\A{padding}{re.escape(expected)}{padding}\z")
    return coalesce(matches, lit(False))


def normalize_letters(text: Column) -> Column:
    """Lowercase the text, strip Portuguese accents and remove all characters outside a-z."""
    unaccented = translate(lower(text), "áàâãéêíóôõúüç", "aaaaeeiooouuc")
    return regexp_replace(unaccented, "[^a-z]", "")


def format_area_label(
    name: Column, area_id: Column, is_critical: Column, suffix: str
) -> Column:
    """Format 'name (id)', appending `suffix` for a critical area; null if name or ID is null."""
    ending = when(is_critical, f"){suffix}").otherwise(")")
    return concat(name, lit(" ("), area_id.cast("string"), ending)


def extract_hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags, including the leading '#'."""
    return array_distinct(regexp_extract_all(text, lit(HASHTAG), 0))


def remove_hashtags(text: Column | str) -> Column:
    return regexp_replace(text, HASHTAG, "")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters, marks and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def plain_words(text: Column | str) -> Column:
    """Tokenize like `words`, excluding tokens with digits, such as codes and house numbers."""
    return regexp_extract_all(lower(text), lit(PLAIN_WORD), 0)


def _map_adjacent_pairs(
    tokens: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, num_pairs), F.slice(tokens, 2, num_pairs), combine
    )


def distinct_bigrams(tokens: Column) -> Column:
    """Return the distinct bigrams, each as two tokens joined by a space.

    Pass a named column rather than an expression, since `tokens` is evaluated several times.
    """
    return array_distinct(
        _map_adjacent_pairs(tokens, lambda a, b: concat_ws(" ", a, b))
    )


def hashed_bigrams(tokens: Column) -> Column:
    """Return a 64-bit hash of each bigram, which is much cheaper to shuffle and compare."""
    return _map_adjacent_pairs(tokens, lambda a, b: xxhash64(a, b))


def fingerprint(*columns: str) -> Column:
    """Hash the full column values into a 32-byte SHA-256 digest to shuffle in their place."""
    values = to_json(array(*(col(name).cast("string") for name in columns)))
    return unhex(sha2(values, 256))
