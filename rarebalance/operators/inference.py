"""Inferring the column types of a text table from all its cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebalance.functions.numbers import UNTYPED_MISSING_TOKENS, parse_number, trim_spaces

# Booleans are written in one of these ways; whole numbers may have ASCII spaces around them.
BOOLEANS = ["true", "True", "TRUE", "false", "False", "FALSE"]
WHOLE_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def _whole(c: Column) -> Column:
    """The cell as a 64-bit integer, or NULL."""
    return F.when(c.rlike(WHOLE_PATTERN), trim_spaces(c).try_cast("long"))


# What turns a cell into each type, tried in this order; NULL means that the cell doesn't fit.
PARSERS = {
    "boolean": lambda c: F.when(c.isin(BOOLEANS), F.lower(c) == "true"),
    "long": _whole,
    "double": parse_number,
}


def _present(name: str) -> Column:
    """The cell, or NULL if it is empty or a mark for a missing value."""
    c = F.col(f"`{name}`")
    return F.when(~c.isin(UNTYPED_MISSING_TOKENS), c)


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[str, int]]:
    """Type and missing cells of each column, from one aggregate over all rows.

    A type is taken when every cell that isn't missing fits it: the first of boolean, long and double,
    else string. One cell anywhere decides, so no sample would do. A column without any value is double.
    """
    checks = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        c = _present(name)
        checks.append(F.count(c).alias(f"present_{i}"))
        checks += [F.count(parse(c)).alias(f"{kind}_{i}") for kind, parse in PARSERS.items()]
    found = df.agg(*checks).first()
    types = {}
    for i, name in enumerate(columns):
        present = found[f"present_{i}"]
        fits = [kind for kind in PARSERS if found[f"{kind}_{i}"] == present]
        types[name] = ("double" if not present else fits[0] if fits else "string"), found["rows"] - present
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The table with the named columns parsed as their types, missing cells as NULL, others as they are."""
    return df.select([
        PARSERS.get(types[name], lambda c: c)(_present(name)).alias(name) if name in types else F.col(f"`{name}`")
        for name in df.columns])
