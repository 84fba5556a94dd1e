"""Scoring a stream of payments: restarts, re-sent rows, unusable rows, and the rows that teach."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.operators.clean import with_finite_features
from rarebalance.operators.metrics import roc_auc, score_counts
from rarebalance.plans import common
from rarebalance.streaming.scoring import DAY, score_payments
from tests.test_streaming import _land_in_slices, _release


def test_restarted_scoring_equals_one_run(spark, sf01):
    folder, staged = _land_in_slices(spark, sf01, "card_txn", "ingested_at", 3)
    clean = with_finite_features(common.clean(spark, sf01))
    train, table = clean.filter(F.col("time") < DAY), tempfile.mkdtemp(prefix="scores-")
    _release(staged, folder, 1)
    first = {r.txn_id: r for r in score_payments(spark, folder, train, table, max_files_per_trigger=1).collect()}
    for i in (2, 3):
        _release(staged, folder, i)
    # After a restart the saved forest goes on: rows given to it now would change it, and must not.
    again = score_payments(spark, folder, clean.limit(0), table, max_files_per_trigger=1)
    rows = {r.txn_id: r for r in again.collect()}
    assert again.count() == len(rows) and first.items() <= rows.items()

    stored = spark.read.parquet(os.path.join(sf01, "card_txn.parquet")).filter(F.col("time") >= DAY)
    assert set(rows) == {r.txn_id for r in stored.select("txn_id").distinct().collect()}
    usable = {r.txn_id for r in with_finite_features(stored).select("txn_id").collect()}
    assert {i for i, r in rows.items() if r.probability is not None} == usable
    assert all(r.prediction == (None if r.probability is None else int(r.probability > 0.5)) for r in rows.values())

    labels = stored.filter(F.col(schemas.LABEL).isin(0, 1)).groupBy("txn_id").agg(F.min(schemas.LABEL).alias("label"))
    entries = again.filter("probability IS NOT NULL").join(labels, "txn_id").select(
        F.lit("forest").alias("model"), "label", F.col("probability").alias("score"), "prediction")
    assert roc_auc(score_counts(entries)).first()["roc_auc"] > 0.5
