"""Reading stored tables with their declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebalance import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def require_columns(columns: Iterable[str], required: Iterable[str], table: str = "table") -> None:
    """Fail, naming the columns found, when any required column is absent (names are case-sensitive)."""
    found = list(columns)
    missing = [c for c in required if c not in found]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks required column(s) {missing}; columns found: {found}"
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def apply_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns that the declared schema knows to their declared types, keeping stored order.

    Columns unknown to the declaration are kept as stored. Nothing is read to do this.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    out = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is None or target == field.dataType:
            out.append(F.col(f"`{field.name}`"))
        else:
            out.append(F.col(f"`{field.name}`").cast(target).alias(field.name))
    return df.select(out)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and enforce its declared types where declared."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.DECLARED.get(name)
    return apply_declared(df, schema) if schema is not None else df


def nan_as_null(df: DataFrame) -> DataFrame:
    """Return NaN in double columns as NULL (a missing value); infinities stay."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name)
        out.append(c)
    return df.select(out)


def scan_payments(spark: SparkSession, data_dir: str, name: str = "card_txn") -> DataFrame:
    """Read labelled payments with their declared schema, failing when time, amount or class is absent.

    Every stored row is returned, repeats included; NaN in a double column comes back as NULL.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df.columns, schemas.REQUIRED, name)
    return nan_as_null(apply_declared(df, schemas.CARD_TXN))
