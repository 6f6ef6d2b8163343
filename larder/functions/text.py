"""Tokenising text for the menu search index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept; empty for null or token-less text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def normalized(text: Column) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(F.trim(text))
