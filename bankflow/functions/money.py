"""Money and integer conversions.

Money is decimal(18,2), rounded half up.  Text converts only when it is a plain
decimal numeral after removing surrounding spaces; commas, currency symbols,
inner spaces and letters fail rather than being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER_TYPES = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"

NUMBER, TEXT_OK, TEXT_FAILED = "number", "text_ok", "text_failed"


def money_from_text(raw: Column) -> Column:
    """Text to decimal(18,2) when it is a plain decimal numeral; null otherwise."""
    t = F.trim(raw)
    return F.when(t.rlike(_NUMERAL), t.try_cast(MONEY))


def token_type(token: Column) -> Column:
    """JSON type of a variant token, e.g. STRING, DECIMAL(5,2), BIGINT, BOOLEAN, NULL."""
    return F.schema_of_variant(token)


def token_is_number(token: Column) -> Column:
    return token_type(token).rlike(_NUMBER_TYPES)


def token_is_string(token: Column) -> Column:
    return token_type(token) == "STRING"


def token_text(token: Column) -> Column:
    """The string value of a JSON string token; null for any other token."""
    return F.when(token_is_string(token), F.try_variant_get(token, "$", "string"))


def money_from_token(token: Column) -> Column:
    """A JSON number rounded half up to two places, or a string converted as text."""
    return (
        F.when(token_is_number(token), F.try_variant_get(token, "$", MONEY))
        .when(token_is_string(token), money_from_text(token_text(token)))
    )


def token_present(token: Column) -> Column:
    """The key is present and its value is not JSON null."""
    return token.isNotNull() & ~F.is_variant_null(token)


def token_outcome(token: Column) -> Column:
    """'number', 'text_ok' or 'text_failed' for a present token; null when absent or null.

    Tokens that are neither numbers nor strings (booleans, objects) count as failed text.
    """
    return (
        F.when(~token_present(token), F.lit(None).cast("string"))
        .when(token_is_number(token), F.lit(NUMBER))
        .when(money_from_token(token).isNotNull(), F.lit(TEXT_OK))
        .otherwise(F.lit(TEXT_FAILED))
    )


def text_outcome(raw: Column) -> Column:
    """Outcome of converting CSV text: 'text_ok' or 'text_failed' (null stays null)."""
    return F.when(raw.isNotNull(), F.when(money_from_text(raw).isNotNull(), TEXT_OK).otherwise(TEXT_FAILED))


def integer_from_text(raw: Column) -> Column:
    """A whole number within 32 bits after trimming; '5.5', words and empty text give null."""
    t = F.trim(raw)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))
