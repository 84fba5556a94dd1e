"""Evaluation of logged fraud models from their scoring log and the payment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarebalance.operators import metrics as ops
from rarebalance.sources.tables import read_table


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scored entries of model_scores labelled with the class of their payment."""
    return ops.score_entries(read_table(spark, data_dir, "model_scores"),
                             read_table(spark, data_dir, "card_txn"))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.model_metrics(entries(spark, data_dir))


def score_log_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged model: entries, confusion counts, accuracy, precision, recall, F1 and ROC AUC."""
    return _metrics(spark, data_dir).select(
        "model", "n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per model, actual and predicted class, all four cells included."""
    return ops.confusion_long(ops.confusion_from_scores(ops.score_counts(entries(spark, data_dir))))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per logged model."""
    return ops.binary_metrics(ops.confusion_from_scores(ops.score_counts(entries(spark, data_dir)))).select(
        "model", "accuracy", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per logged model."""
    return ops.roc_auc(ops.score_counts(entries(spark, data_dir)))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per logged model from binned scores, for logs too large to order exactly."""
    return ops.approx_roc_auc(entries(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per logged model at each distinct threshold, collinear points removed."""
    return ops.roc_curve(ops.score_counts(entries(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per logged model."""
    return ops.classification_report(ops.confusion_from_scores(ops.score_counts(entries(spark, data_dir))))


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics per logged model, rounded to four decimals."""
    return ops.comparison_table(_metrics(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics per logged model in long form."""
    return ops.metrics_long(_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning logged model by recall, by F1 and by ROC AUC."""
    return ops.best_model(_metrics(spark, data_dir))


# The results of the jobs above stated in DuckDB SQL, used to check them.

# Distinct scored entries labelled with their payment's class, and the prediction.
ENTRIES_SQL = (
    'SELECT DISTINCT s.*, l.label, (s.score > 0.5)::INTEGER AS prediction FROM model_scores s '
    'JOIN (SELECT txn_id, min("class") AS label FROM card_txn WHERE "class" IN (0, 1) GROUP BY txn_id) l '
    'USING (txn_id) WHERE s.score IS NOT NULL')

_COUNTS_SQL = (
    f"SELECT model, count(*) AS n, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, "
    f"count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp, "
    f"count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, "
    f"count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM ({ENTRIES_SQL}) GROUP BY model")


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END"


# Pairs (rare, common) where the rare entry scores higher, ties counting one half.
ROC_AUC_SQL = (
    f"WITH e AS ({ENTRIES_SQL}), per AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM e GROUP BY model, score), "
    "c AS (SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score) - neg AS below FROM per) "
    "SELECT model, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL "
    "ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM c GROUP BY model")

_METRICS_SQL = (
    f"SELECT c.*, {_ratio('tp + tn', 'n')} AS accuracy, {_ratio('tp', 'tp + fp')} AS precision, "
    f"{_ratio('tp', 'tp + fn')} AS recall, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1, a.roc_auc "
    f"FROM ({_COUNTS_SQL}) c LEFT JOIN ({ROC_AUC_SQL}) a USING (model)")

SCORE_LOG_EVALUATION_SQL = (
    "SELECT model, n, tn, fp, fn, tp, accuracy, precision, recall, f1, roc_auc FROM (" + _METRICS_SQL + ")")

CONFUSION_MATRIX_SQL = (
    f"SELECT model, cell.actual::INTEGER AS actual, cell.predicted::INTEGER AS predicted, "
    f"(CASE WHEN cell.actual = 0 AND cell.predicted = 0 THEN tn WHEN cell.actual = 0 THEN fp "
    f"WHEN cell.predicted = 0 THEN fn ELSE tp END)::BIGINT AS count "
    f"FROM ({_COUNTS_SQL}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(actual, predicted)")

BINARY_METRICS_SQL = "SELECT model, accuracy, precision, recall, f1 FROM (" + _METRICS_SQL + ")"

COMPARISON_TABLE_SQL = ("SELECT model, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision, "
                        "round(recall, 4) AS recall, round(f1, 4) AS f1, round(roc_auc, 4) AS roc_auc FROM ("
                        + _METRICS_SQL + ")")

METRICS_LONG_SQL = (
    "SELECT model, metric, value FROM (" + _METRICS_SQL + ") m, LATERAL (VALUES ('accuracy', accuracy), "
    "('precision', precision), ('recall', recall), ('f1', f1), ('roc_auc', roc_auc)) v(metric, value)")

BEST_MODEL_SQL = (
    "SELECT metric, model, value FROM (SELECT metric, model, value, row_number() OVER (PARTITION BY metric "
    "ORDER BY value DESC, CASE model WHEN 'original' THEN 0 WHEN 'smote' THEN 1 WHEN 'synthetic' THEN 2 "
    "ELSE 3 END, model) AS r FROM (SELECT model, metric, value FROM (" + _METRICS_SQL + ") m, LATERAL "
    "(VALUES ('recall', recall), ('f1', f1), ('roc_auc', roc_auc)) v(metric, value)) WHERE value IS NOT NULL) "
    "WHERE r = 1")

CLASSIFICATION_REPORT_SQL = (
    "SELECT model, label, precision, recall, f1, support FROM (SELECT c.*, "
    f"{_ratio('tn', 'tn + fn')} AS p0, {_ratio('tn', 'tn + fp')} AS r0, {_ratio('2 * tn', '2 * tn + fn + fp')} AS f0, "
    f"{_ratio('tp', 'tp + fp')} AS p1, {_ratio('tp', 'tp + fn')} AS r1, {_ratio('2 * tp', '2 * tp + fp + fn')} AS f1_, "
    f"tn + fp AS s0, tp + fn AS s1 FROM ({_COUNTS_SQL}) c) m, LATERAL (VALUES "
    "('0', p0, r0, f0, s0), ('1', p1, r1, f1_, s1), ('accuracy', NULL, NULL, "
    f"{_ratio('tp + tn', 'n')}, n), ('macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, n), "
    f"('weighted avg', {_ratio('p0 * s0 + p1 * s1', 'n')}, {_ratio('r0 * s0 + r1 * s1', 'n')}, "
    f"{_ratio('f0 * s0 + f1_ * s1', 'n')}, n)) v(label, precision, recall, f1, support)")

ROC_CURVE_SQL = (
    f"WITH e AS ({ENTRIES_SQL}), per AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, "
    "count(*) FILTER (WHERE label = 0) AS neg FROM e GROUP BY model, score), "
    "tot AS (SELECT model, sum(pos) AS p, sum(neg) AS n FROM per GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0), "
    "c AS (SELECT model, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM per "
    "WINDOW w AS (PARTITION BY model ORDER BY score DESC)), "
    "d AS (SELECT *, lag(tp) OVER o AS tp0, lag(fp) OVER o AS fp0, lead(tp) OVER o AS tp2, lead(fp) OVER o AS fp2 "
    "FROM c WINDOW o AS (PARTITION BY model ORDER BY score DESC)), "
    "k AS (SELECT * FROM d WHERE NOT (tp0 IS NOT NULL AND tp2 IS NOT NULL AND tp2 - 2 * tp + tp0 = 0 "
    "AND fp2 - 2 * fp + fp0 = 0)) "
    "SELECT model, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot UNION ALL "
    "SELECT k.model, (row_number() OVER (PARTITION BY k.model ORDER BY score DESC))::INTEGER, score, "
    "fp / n, tp / p FROM k JOIN tot USING (model)")

APPROX_ROC_AUC_SQL = ROC_AUC_SQL
