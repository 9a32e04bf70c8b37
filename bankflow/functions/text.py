"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def trim_text(c: Column) -> Column:
    """Remove surrounding spaces (tabs and other whitespace are kept)."""
    return F.trim(c)


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only, leaving every other character as it is."""
    return F.translate(c, _LOWER, _UPPER)


def normalize_code(c: Column) -> Column:
    """Standard form of an enumerated code: surrounding spaces removed, ASCII upper case."""
    return ascii_upper(F.trim(c))


def strip_whitespace(c: Column) -> Column:
    """Remove every whitespace character anywhere in the text (phone numbers)."""
    return F.regexp_replace(c, r"\s+", "")


def is_blank(c: Column) -> Column:
    """True when the value is null or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def trimmed_key(c: Column) -> Column:
    """A natural key with surrounding spaces removed; null when nothing is left."""
    t = F.trim(c)
    return F.when(t != "", t)
