"""Classifier evaluation from a table of (model, label, score) entries.

Every metric starts from counts per (model, score, label), which map-side combining shrinks to one
row per distinct score before any shuffle. Ranking metrics then need running totals over scores;
these come from bucketed running totals, so a model with very many distinct scores is never
ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebalance.operators.ordering import running_totals

# Arms of an augmentation comparison, in the order that wins ties.
ARM_ORDER = ["original", "smote", "synthetic"]

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def score_entries(scores: DataFrame, payments: DataFrame, label_col: str = "class") -> DataFrame:
    """Distinct scoring-log rows with a score, labelled from the payments table.

    Entries whose payment is absent or whose label is not 0 or 1 are left out. Replays are removed
    before the join, with map-side combining, and labels are reduced to one row per txn_id, so
    neither side can multiply entries. A payment scored very often then only skews the join, which
    adaptive execution splits, rather than a de-duplication that would inherit the join's keys.
    Returns model, txn_id, score, label and prediction (1 when score > 0.5).
    """
    labels = (payments.filter(F.col(label_col).isin(0, 1))
              .groupBy("txn_id").agg(F.min(label_col).alias("label")))
    entries = scores.filter(F.col("score").isNotNull()).dropDuplicates().join(labels, "txn_id")
    return entries.select("model", "txn_id", "score", "label",
                          (F.col("score") > 0.5).cast("int").alias("prediction"))


def score_counts(entries: DataFrame) -> DataFrame:
    """Positive and negative entries per (model, score)."""
    return entries.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def confusion_counts(entries: DataFrame) -> DataFrame:
    """tn, fp, fn, tp and n per model."""
    a, p = F.col("label"), F.col("prediction")
    return entries.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"))


def confusion_from_scores(counts_by_score: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp and n per model from counts per (model, score); predicted 1 when score > threshold.

    The decision is a function of the score, so every metric can start from the one small table of
    counts per distinct score, and the scan and join behind it run once.
    """
    hi = F.col("score") > F.lit(threshold)
    pos, neg = F.col("pos"), F.col("neg")
    return counts_by_score.groupBy("model").agg(
        (F.sum(pos) + F.sum(neg)).alias("n"),
        F.sum(F.when(~hi, neg).otherwise(0)).alias("tn"), F.sum(F.when(hi, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(~hi, pos).otherwise(0)).alias("fn"), F.sum(F.when(hi, pos).otherwise(0)).alias("tp"))


def confusion_long(counts: DataFrame) -> DataFrame:
    """The four cells per model as (model, actual, predicted, count), empty cells included."""
    return counts.select("model", F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, count)")
    ).select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
             F.col("count").cast("long"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and the rare class's precision, recall and F1 from confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        "*",
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(counts_by_score: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per model; ties count one half; NULL without both classes.

    AUC = sum over scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    """
    cum = running_totals(counts_by_score, ["model"], "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    return cum.groupBy("model").agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_area")
    ).select("model", F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(None).cast("double"))
             .otherwise(F.col("_area") / (F.col("_p").cast("double") * F.col("_n"))).alias("roc_auc"))


def approx_roc_auc(entries: DataFrame, bins: int = 1024) -> DataFrame:
    """ROC AUC per model from scores binned at about ``bins`` quantiles of the class-0 scores.

    Pairs within one bin count one half, so the error is at most half the largest share of class-0
    scores inside a bin: about half of 1 / ``bins``, however closely the scores are packed. A score
    that is itself a cut has a bin of its own, so ties stay exact.
    """
    step = 32  # cuts are searched in two steps of about this many
    probs = [i / bins for i in range(bins + 1)]
    cuts = entries.groupBy("model").agg(
        F.array_sort(F.array_distinct(F.coalesce(
            F.percentile_approx(F.when(F.col("label") == 0, F.col("score")), probs, 10 * bins),
            F.array().cast("array<double>")))).alias("_cuts"))
    cuts = cuts.withColumn("_every", F.filter("_cuts", lambda c, i: i % step == step - 1))
    score = F.col("score")
    coarse = step * F.size(F.filter("_every", lambda c: c < score))
    below = coarse + F.size(F.filter(F.slice("_cuts", coarse + 1, F.lit(step)), lambda c: c < score))
    is_cut = F.coalesce(F.get("_cuts", below) == score, F.lit(False)).cast("long")
    binned = entries.join(cuts, "model").withColumn("score", 2 * below.cast("long") + is_cut)
    return roc_auc(score_counts(binned.drop("_cuts", "_every")))


def roc_curve(counts_by_score: DataFrame) -> DataFrame:
    """ROC points per model, highest threshold first, with collinear interior points removed.

    For each distinct score s: fpr and tpr among entries with score >= s. Interior points whose
    false- and true-positive counts both have zero second difference are dropped; (0, 0) with a
    NULL threshold is prepended. Neighbours are found by joining on a point's rank, not by ordering
    a whole model in one window.
    """
    desc = counts_by_score.select("model", (-F.col("score")).alias("_key"), "score", "pos", "neg",
                                  F.lit(1).alias("one"))
    cum = running_totals(desc, ["model"], "_key", ["pos", "neg", "one"])
    totals = counts_by_score.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                                  F.count(F.lit(1)).alias("K"))
    pts = cum.select("model", "score", F.col("cum_one").alias("r"),
                     F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    prev = pts.select("model", (F.col("r") + 1).alias("r"), F.col("tp").alias("tp0"), F.col("fp").alias("fp0"))
    nxt = pts.select("model", (F.col("r") - 1).alias("r"), F.col("tp").alias("tp2"), F.col("fp").alias("fp2"))
    both = pts.join(prev, ["model", "r"], "left").join(nxt, ["model", "r"], "left").join(totals, "model")
    interior = F.col("tp0").isNotNull() & F.col("tp2").isNotNull()
    flat = ((F.col("tp2") - 2 * F.col("tp") + F.col("tp0")) == 0) & \
           ((F.col("fp2") - 2 * F.col("fp") + F.col("fp0")) == 0)
    kept = both.filter(~(interior & flat)).filter((F.col("P") > 0) & (F.col("N") > 0))
    kept = kept.select("model", "r", "score", "tp", "fp", "P", "N", F.lit(1).alias("one"))
    numbered = running_totals(kept, ["model"], "r", ["one"], prefix="k_")
    points = numbered.select("model", F.col("k_one").cast("int").alias("point"),
                             F.col("score").alias("threshold"),
                             (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = totals.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def classification_report(counts: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support of each class, accuracy, macro and weighted means."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * tp, 2 * tp + fp + fn)
    f1_0 = _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def w(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, n)

    base = counts.select(
        "model",
        F.array(
            F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"),
                     f1_0.alias("f1"), s0.cast("long").alias("support")),
            F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"),
                     f1_1.alias("f1"), s1.cast("long").alias("support")),
            F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                     n.cast("long").alias("support")),
            F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                     ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"),
                     n.cast("long").alias("support")),
            F.struct(F.lit("weighted avg").alias("label"), w(p0, p1).alias("precision"),
                     w(r0, r1).alias("recall"), w(f1_0, f1_1).alias("f1"),
                     n.cast("long").alias("support")),
        ).alias("_rows"))
    return base.select("model", F.inline("_rows"))


def model_metrics(entries: DataFrame) -> DataFrame:
    """One row per model: n, the confusion counts, accuracy, precision, recall, F1 and ROC AUC."""
    by_score = score_counts(entries)
    counts = binary_metrics(confusion_from_scores(by_score))
    return counts.join(roc_auc(by_score), "model", "left")


def comparison_table(metrics: DataFrame, decimals: int = 4) -> DataFrame:
    """The five metrics per model rounded to ``decimals`` places, kept numeric."""
    return metrics.select("model", *[F.round(m, decimals).alias(m) for m in METRICS])


def metrics_long(metrics: DataFrame) -> DataFrame:
    """The five metrics as (model, metric, value), NULL values kept as rows."""
    return metrics.select("model", *METRICS).unpivot("model", METRICS, "metric", "value")


def arm_rank(model: Column, arms: Sequence[str] = ARM_ORDER) -> Column:
    """Tie-break order: the named arms first in their order, then other names ascending."""
    expr = F.lit(len(arms))
    for i, arm in reversed(list(enumerate(arms))):
        expr = F.when(model == F.lit(arm), F.lit(i)).otherwise(expr)
    return expr


def best_model(metrics: DataFrame, criteria: Sequence[str] = ("recall", "f1", "roc_auc")) -> DataFrame:
    """The winning model per criterion: largest value, NULL never wins, earlier arm wins ties."""
    long = metrics.select("model", *criteria).unpivot("model", list(criteria), "metric", "value") \
        .filter(F.col("value").isNotNull())
    # One row per model and criterion: a handful of rows per window.
    order = Window.partitionBy("metric").orderBy(F.desc("value"), arm_rank(F.col("model")), "model")
    return long.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1) \
        .select("metric", "model", "value")
