"""String matching and labelling expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, translate, when


def blank_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(blank_as_null(text), lit(default))


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so accented and other non-ASCII letters keep their case."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any substring, ignoring ASCII case. False for null."""
    lowercased = fold_ascii(text)
    matches = (
        lowercased.contains(fold_ascii(lit(substring))) for substring in substrings
    )
    return text.isNotNull() & reduce(operator.or_, matches, lit(False))


def contains_none(columns: Iterable[Column], substring: str) -> Column:
    """Return whether no column contains the substring, ignoring ASCII case. Nulls never match."""
    return reduce(operator.and_, (~contains_any(text, [substring]) for text in columns))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = (when(condition, lit(label)) for label, condition in conditions.items())
    return array_compact(array(*labels).cast("array<string>"))
