"""Number parsing and finiteness tests as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with at least one digit overall, optional fraction,
# optional exponent. Java's parser also accepts forms such as "1d" or "0x1p3"; the guard rejects them.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Infinity spelled "inf" or "infinity" in any letter case, with an optional sign.
INFINITY_PATTERN = r"\A[+-]?(inf|infinity)\z"

# Text a CSV reader treats as a missing value when it is the whole cell, exactly as written.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                  "#N/A", "#NA", "<NA>", "None"]

# The same for a file whose columns have no declared types: also the marks of spreadsheets and C runtimes.
UNTYPED_MISSING_TOKENS = [*MISSING_TOKENS, "#N/A N/A", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.btrim(_col(c), F.lit(" "))


def parse_number(c: str | Column) -> Column:
    """Parse text as a double; anything that is not a decimal number or an infinity gives NULL.

    Numbers beyond the double range become infinities; ``nan`` gives NULL.
    """
    s = trim_spaces(c)
    lowered = F.lower(s)
    negative = F.startswith(s, F.lit("-"))
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(lowered.rlike(INFINITY_PATTERN),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(None).cast("double"))
    )


def truncate_to_int(c: str | Column) -> Column:
    """Truncate a double toward zero to an int; NULL and values outside the int range give NULL."""
    return _col(c).try_cast("int")


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that aggregates treat it as missing."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_missing(c: str | Column, is_double: bool = True) -> Column:
    """True when the value is NULL, or NaN for a double."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if is_double else x.isNull()


def finite(c: str | Column) -> Column:
    """True when the value is neither NULL, NaN nor an infinity."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
