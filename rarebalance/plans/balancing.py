"""Balancing jobs: SMOTE to parity and the class counts before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarebalance import schemas, workspace
from rarebalance.operators.counts import stage_balance
from rarebalance.operators.smote import smote
from rarebalance.plans.common import CLEAN_FINITE_SQL, clean_finite


def smote_balanced(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean finite payments plus SMOTE fraud rows up to parity (new rows have txn_id NULL)."""
    return smote(clean_finite(spark, data_dir), seed=seed)


def balance_with_smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Clean the payments, add SMOTE fraud rows up to parity, and count classes before and after.

    The balanced table is written to the shared output folder (``smote_balanced``) so that later
    exports read it instead of recomputing the neighbour search. Returns stage, common, rare, total
    and ratio for 'before' and 'after'.
    """
    before = workspace.materialize(clean_finite(spark, data_dir), "clean_finite")
    balanced = smote(before, seed=seed)
    path = workspace.output_path(spark, "smote_balanced", data_dir)
    balanced.write.mode("overwrite").parquet(path)
    after = spark.read.parquet(path)
    return stage_balance({"before": before, "after": after}, schemas.LABEL, total="classes")




# Check SQL (DuckDB): the counts follow from the classes of the clean finite payments, since
# SMOTE adds exactly max(0, common - rare) rows of class 1.
BALANCE_WITH_SMOTE_SQL = (
    f'WITH c AS (SELECT count(*) FILTER (WHERE "class" = 0) AS common, count(*) FILTER (WHERE "class" = 1) '
    f"AS rare FROM ({CLEAN_FINITE_SQL})) "
    "SELECT 'before' AS stage, common, rare, common + rare AS total, common::DOUBLE / greatest(rare, 1) AS ratio "
    "FROM c UNION ALL SELECT 'after', common, greatest(rare, common), common + greatest(rare, common), "
    "common::DOUBLE / greatest(greatest(rare, common), 1) FROM c")
