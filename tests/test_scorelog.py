"""Evaluation of logged models against equivalent DuckDB SQL, plus a small golden case."""

from __future__ import annotations

import pytest

from rarebalance.operators import metrics as ops
from rarebalance.plans import scorelog as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.score_log_evaluation, jobs.SCORE_LOG_EVALUATION_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.binary_metrics, jobs.BINARY_METRICS_SQL),
    (jobs.roc_auc, jobs.ROC_AUC_SQL),
    (jobs.approx_roc_auc, jobs.APPROX_ROC_AUC_SQL),
    (jobs.roc_curve, jobs.ROC_CURVE_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.comparison_table, jobs.COMPARISON_TABLE_SQL),
    (jobs.metrics_long, jobs.METRICS_LONG_SQL),
    (jobs.best_model, jobs.BEST_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    tol = 1e-3 if job is jobs.approx_roc_auc else 1e-9
    assert_same_rows(job(spark, data_dir), data_dir, sql, rel=1e-9, abs_tol=tol)


def _golden(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.2), ("m", 0, 0.5), ("m", 0, 0.7), ("m", 1, 0.5), ("m", 1, 0.9)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    return df.selectExpr("model", "label", "score", "cast(score > 0.5 as int) as prediction")


def test_golden_predictions(spark):
    entries = _golden(spark)
    counts = ops.confusion_counts(entries).first()
    assert (counts.tn, counts.fp, counts.fn, counts.tp) == (3, 1, 1, 1)
    m = ops.binary_metrics(ops.confusion_counts(entries)).first()
    assert round(m.accuracy, 6) == 0.666667 and m.precision == m.recall == m.f1 == 0.5
    assert ops.roc_auc(ops.score_counts(entries)).first().roc_auc == 0.8125
    curve = ops.roc_curve(ops.score_counts(entries)).orderBy("point").collect()
    assert [(r.fpr, r.tpr) for r in curve][0] == (0.0, 0.0)
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)


def test_reversed_scores_give_complement(spark):
    entries = _golden(spark)
    flipped = entries.selectExpr("model", "label", "-score as score", "prediction")
    a = ops.roc_auc(ops.score_counts(entries)).first().roc_auc
    b = ops.roc_auc(ops.score_counts(flipped)).first().roc_auc
    assert abs(a + b - 1.0) < 1e-12
