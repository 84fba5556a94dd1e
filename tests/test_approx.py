"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.operators import metrics
from rarebalance.plans import common, profiling, scorelog


def test_approx_quartiles_are_values_within_rank_tolerance(spark, sf01):
    approx = {(r["class"], r.feature): r for r in profiling.approx_class_summary(spark, sf01).collect()}
    exact = {(r["class"], r.feature): r for r in profiling.class_summary(spark, sf01).collect()}
    long = common.clean(spark, sf01).unpivot(["class"], schemas.FEATURES, "feature", "value").toPandas()
    for key, row in approx.items():
        values = sorted(long[(long["class"] == key[0]) & (long.feature == key[1])].value)
        n = len(values)
        assert row["count"] == exact[key]["count"] and row["min"] == exact[key]["min"]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = row[name]
            assert q in values
            ranks = [i for i, v in enumerate(values) if v == q]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_rows_within_two_percent(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        data_dir = f"{data_root}/{sf}"
        got = profiling.approx_duplicate_rows(spark, data_dir).first()
        con = duckdb.connect()
        exact = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {common.DATA_SQL} FROM "
                            f"read_parquet('{data_dir}/card_txn.parquet'))").fetchall()[0][0]
        assert abs(got.distinct_rows - exact) <= 0.02 * exact
        assert got.rows - got.distinct_rows == got.duplicate_rows


def test_approx_auc_within_a_thousandth_on_continuous_scores(spark, sf01):
    entries = scorelog.entries(spark, sf01)
    # Spread the logged scores into continuous values while keeping their order.
    jittered = entries.withColumn("score", F.col("score") * 0.999 + F.rand(7) * 0.001)
    jittered = jittered.cache()
    exact = {r.model: r.roc_auc for r in metrics.roc_auc(metrics.score_counts(jittered)).collect()}
    approx = {r.model: r.roc_auc for r in metrics.approx_roc_auc(jittered).collect()}
    for model, value in exact.items():
        assert abs(approx[model] - value) <= 0.001
