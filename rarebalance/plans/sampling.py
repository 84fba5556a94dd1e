"""Splitting, shuffling and assembling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance import schemas, workspace
from rarebalance.operators import sampling as ops
from rarebalance.operators.counts import stage_balance
from rarebalance.operators.ordering import stratified_split as split_rows
from rarebalance.plans.common import CLEAN_PAYMENTS_SQL, FEATURE_SQL, clean, generated, quoted, rare_clean
from rarebalance.sources.csv import write_csv
from rarebalance.sources.tables import read_table

APPEND_COLUMNS = ["txn_id", "gen_row_id", *schemas.FEATURES, schemas.LABEL]


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Each clean payment tagged 'train' or 'test' with exact per-class test quotas."""
    df = clean(spark, data_dir).select("txn_id", schemas.LABEL)
    return split_rows(df, schemas.LABEL, "txn_id", test_share, seed).select("txn_id", schemas.LABEL, "split")


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible random position 0 ... n-1 for every clean payment."""
    df = clean(spark, data_dir).select("txn_id")
    return ops.shuffle_positions(df, ["txn_id"], seed).select("txn_id", "position")


def force_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered synthetic rows with their label set to the fraud class."""
    return ops.force_label(generated(spark, data_dir))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments and delivered synthetic rows stacked by column name, nothing merged."""
    return ops.append_rows(clean(spark, data_dir), generated(spark, data_dir), APPEND_COLUMNS)


def balanced_dataset(spark: SparkSession, data_dir: str, seed: int = 42,
                     output: str | None = None) -> DataFrame:
    """Clean payments plus delivered rows labelled fraud, shuffled, written as CSV and returned.

    Class counts before and after are written beside the table (``balanced_dataset_counts``).
    """
    payments = clean(spark, data_dir)
    delivered = ops.force_label(generated(spark, data_dir))
    merged = ops.append_rows(payments, delivered, APPEND_COLUMNS)
    table = ops.shuffle_positions(merged, ["txn_id", "gen_row_id"], seed).select("position", *APPEND_COLUMNS)
    table = workspace.materialize(table, "balanced_dataset")
    path = output or workspace.output_path(spark, "balanced_dataset", data_dir)
    write_csv(table, path)
    counts = stage_balance({"before": payments, "after": table})
    counts.write.mode("overwrite").parquet(path + "_counts")
    return table


def detect_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semantic type of each column of the fraud rows, honouring ids declared in the catalog."""
    catalog = read_table(spark, data_dir, "feature_catalog")
    declared = [r[0] for r in catalog.filter(F.col("sdtype") == "id").select("column_name").collect()]
    columns = ["txn_id", *schemas.FEATURES, schemas.LABEL]
    return ops.semantic_types(rare_clean(spark, data_dir).select(columns), columns, declared)


# The results of the jobs above stated in DuckDB SQL, used to check them.

APPEND_ROWS_SQL = (f"SELECT txn_id, NULL::BIGINT AS gen_row_id, {FEATURE_SQL}, \"class\" FROM ({CLEAN_PAYMENTS_SQL}) "
                   f"UNION ALL SELECT NULL::BIGINT, gen_row_id, {FEATURE_SQL}, \"class\" FROM generated_txn")

FORCE_LABEL_SQL = 'SELECT * REPLACE (1::INTEGER AS "class") FROM generated_txn'

_META_COLUMNS = ["txn_id", *schemas.FEATURES, schemas.LABEL]

DETECT_METADATA_SQL = (
    f'WITH rare AS (SELECT * FROM ({CLEAN_PAYMENTS_SQL}) WHERE "class" = 1), '
    "n AS (SELECT count(*) AS n FROM rare), "
    f"long AS (SELECT column_name, value FROM (UNPIVOT (SELECT "
    + ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _META_COLUMNS)
    + f" FROM rare) ON {quoted(_META_COLUMNS)} INTO NAME column_name VALUE value)), "
    "p AS (SELECT column_name, count(DISTINCT value) AS d, bool_and(value >= 0 AND value = floor(value) "
    "AND abs(value) <> 'inf'::DOUBLE) AS whole FROM long GROUP BY column_name), "
    f"cols AS (SELECT * FROM (VALUES {', '.join(chr(40) + repr(c) + chr(41) for c in _META_COLUMNS)}) t(column_name)) "
    "SELECT cols.column_name, CASE WHEN c.sdtype = 'id' THEN 'id' "
    "WHEN coalesce(p.whole, TRUE) AND coalesce(p.d, 0) <= least(10, n / 10) THEN 'categorical' "
    "ELSE 'numerical' END AS sdtype FROM cols LEFT JOIN p USING (column_name) "
    "LEFT JOIN feature_catalog c USING (column_name), n")
