"""Parsing of the order feed's count and amount text.

Both take text whose outer whitespace is already stripped (see ``strip_outer``) and
return NULL for a value that cannot be parsed, so callers can flag or reject the line; a
blank or missing value means 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An exponent of four digits or more: nothing is left of the amount, or it cannot fit.
_HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{3,}$"
_NOTHING = r"^[+-]?[0.]+[eE]|[eE]-"

AMOUNT_TYPE = "decimal(12,2)"


def parse_count(s: Column) -> Column:
    """Optionally signed decimal integer in int range; blank or NULL gives 0."""
    return (
        F.when(s.isNull() | (s == ""), F.lit(0))
        .when(s.rlike(_INTEGER), s.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_amount(s: Column) -> Column:
    """Finite decimal number with optional sign and exponent, rounded half-up to cents.

    Blank or NULL gives 0; text that is not such a number, or that does not fit
    decimal(12,2) after rounding, gives NULL.
    """
    exponent = s.contains("e") | s.contains("E")
    return (
        F.when(s.isNull() | (s == ""), F.lit(0).cast(AMOUNT_TYPE))
        .when(exponent & s.rlike(_DECIMAL) & s.rlike(_HUGE_EXPONENT), F.when(s.rlike(_NOTHING), F.lit(0).cast(AMOUNT_TYPE)))
        .when(s.rlike(_DECIMAL), s.try_cast(AMOUNT_TYPE))
        .otherwise(F.lit(None).cast(AMOUNT_TYPE))
    )
