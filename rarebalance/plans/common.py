"""Inputs shared by the jobs: the cleaned payments and their finite-feature subset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarebalance import schemas
from rarebalance.operators.clean import clean_payments, with_finite_features
from rarebalance.sources.tables import read_table, require_columns, scan_payments


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn as stored, with its declared types and NaN returned as NULL."""
    return scan_payments(spark, data_dir, "card_txn")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean payments: complete rows, one per distinct data row, with the smallest txn_id."""
    raw = read_table(spark, data_dir, "card_txn")
    require_columns(raw.columns, schemas.REQUIRED, "card_txn")
    return clean_payments(raw)


def clean_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments whose features are all finite, the input of models and neighbour search."""
    return with_finite_features(clean(spark, data_dir))


def generated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generated_txn")


def rare_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments of the fraud class: the real rows that generated rows are judged against."""
    df = clean(spark, data_dir)
    return df.filter(df[schemas.LABEL] == 1)


# The same results stated in DuckDB SQL over the stored tables, registered as views under their names.

def quoted(columns) -> str:
    return ", ".join(f'"{c}"' for c in columns)


def nan_sql(c: str) -> str:
    """NaN test by text form: DuckDB may fold isnan() away using Parquet statistics that omit NaN."""
    return f"lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"


def finite_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT {nan_sql(c)} AND abs({c}) <> 'inf'::DOUBLE)"


FEATURE_SQL = quoted(schemas.FEATURES)
DATA_SQL = quoted(schemas.DATA_COLUMNS)
COMPLETE_SQL = " AND ".join(
    [f'"{c}" IS NOT NULL AND NOT {nan_sql(chr(34) + c + chr(34))}' for c in schemas.FEATURES]
    + ['"class" IS NOT NULL'])
FINITE_SQL = " AND ".join(finite_sql(f'"{c}"') for c in schemas.FEATURES)

# The clean payments: complete rows, one per distinct data row, with its smallest txn_id.
CLEAN_PAYMENTS_SQL = (f'SELECT min(txn_id) AS txn_id, {DATA_SQL} FROM card_txn '
                      f'WHERE {COMPLETE_SQL} GROUP BY {DATA_SQL}')

# Clean payments whose features are all finite.
CLEAN_FINITE_SQL = f"SELECT * FROM ({CLEAN_PAYMENTS_SQL}) WHERE {FINITE_SQL}"
