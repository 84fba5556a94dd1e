"""Profiling jobs against equivalent DuckDB SQL, plus small golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rarebalance.operators.ordering import class_quotas, running_totals
from rarebalance.plans import profiling as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.dataset_info, jobs.DATASET_INFO_SQL),
    (jobs.class_distribution, jobs.CLASS_DISTRIBUTION_SQL),
    (jobs.imbalance_ratio, jobs.IMBALANCE_RATIO_SQL),
    (jobs.balance_target, jobs.BALANCE_TARGET_SQL),
    (jobs.class_summary, jobs.CLASS_SUMMARY_SQL),
    (jobs.amount_by_class, jobs.AMOUNT_BY_CLASS_SQL),
    (jobs.density_histogram, jobs.DENSITY_HISTOGRAM_SQL),
    (jobs.count_histogram, jobs.COUNT_HISTOGRAM_SQL),
    (jobs.cap_majority, jobs.CAP_MAJORITY_SQL),
    (jobs.box_stats, jobs.BOX_STATS_SQL),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    (jobs.balance_before_after, jobs.BALANCE_BEFORE_AFTER_SQL),
    (jobs.split_summary, jobs.SPLIT_SUMMARY_SQL),
    (jobs.fraud_rate_by_amount_band, jobs.FRAUD_RATE_BY_AMOUNT_BAND_SQL),
    (jobs.card_activity, jobs.CARD_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, rel=1e-6)


def test_bucketed_running_totals_equal_one_task_path(spark):
    # Many groups of made-up values, one of them holding most rows, with repeated values.
    rows = [(g if i % 3 else 0, float((i * 7919) % 1013)) for i, g in enumerate(range(3000)) for _ in (0,)]
    df = spark.createDataFrame([(g % 4, v) for g, v in rows], "g int, v double") \
        .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    simple = running_totals(df, ["g"], "v", ["c"]).collect()
    bucketed = running_totals(df, ["g"], "v", ["c"], buckets=16).collect()
    assert sorted(simple) == sorted(bucketed)


def test_quotas_are_exact():
    assert class_quotas({0: 977, 1: 23}, 0.2) == {0: 195, 1: 5}
    assert sum(class_quotas({0: 2950, 1: 11, 2: 3}, 0.2).values()) == 593
