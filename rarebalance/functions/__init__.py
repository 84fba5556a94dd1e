"""Column expressions shared by the operators; all of them run inside the JVM."""

from rarebalance.functions.numbers import (
    finite,
    is_missing,
    nan_to_null,
    parse_number,
    truncate_to_int,
)
from rarebalance.functions.random import uniform

__all__ = ["finite", "is_missing", "nan_to_null", "parse_number", "truncate_to_int", "uniform"]
