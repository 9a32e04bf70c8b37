"""Canonical spellings: currency, province and coordinates."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions.text import ascii_upper, normalize_code


def currency(raw: Column, aliases=K.CURRENCY_ALIASES, target: str = K.CURRENCY) -> Column:
    """The target currency when the trimmed, upper-cased token is an alias of it; else null."""
    allowed = sorted({a.upper() for a in aliases} | {target.upper()})
    return F.when(normalize_code(raw).isin(allowed), F.lit(target))


def currency_variant(raw: Column, target: str = K.CURRENCY) -> Column:
    """A present currency token that is not exactly the target text."""
    return raw.isNotNull() & (raw != F.lit(target))


def _reduce_province(c: Column) -> Column:
    return F.translate(ascii_upper(c), " -.", "")


def _province_lookup() -> dict[str, str]:
    out: dict[str, str] = {}
    for name, code, short in K.PROVINCES:
        for spelling in (name, code, short):
            if spelling:
                out[spelling.upper().replace(" ", "").replace("-", "").replace(".", "")] = name
    return out


def province(raw: Column) -> Column:
    """One of the nine canonical province names, or null when unrecognisable.

    Case, spaces, hyphens and periods never matter; codes (GP, KZN ...) and the
    short Cape forms (W. Cape) are understood.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(_province_lookup().items()))])
    return F.try_element_at(lookup, _reduce_province(raw))


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _coordinate(part: Column) -> Column:
    t = F.trim(part)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def latitude(raw: Column) -> Column:
    """The text before the first comma, as a double."""
    return _coordinate(F.get(F.split(raw, ",", -1), 0))


def longitude(raw: Column) -> Column:
    """The text between the first and the next comma, as a double."""
    return _coordinate(F.get(F.split(raw, ",", -1), 1))
