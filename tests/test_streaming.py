"""Streaming jobs: resumed runs over files landing in arrival order equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.operators import metrics
from rarebalance.plans import common
from rarebalance.streaming import jobs


def _land_in_slices(spark, data_dir, table, order_col, slices):
    """Write the stored table as ``slices`` files in arrival order; return the landing folder and files."""
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    bounded = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_col)))
    staged = tempfile.mkdtemp(prefix=f"staged-{table}-")
    for i in range(1, slices + 1):
        bounded.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{staged}/{i}")
    return folder, staged


def _release(staged, folder, i):
    part = [f for f in os.listdir(f"{staged}/{i}") if f.endswith(".parquet")][0]
    os.link(f"{staged}/{i}/{part}", f"{folder}/part-{i:03d}.parquet")


def test_ingest_clean_survives_restarts(spark, sf01):
    folder, staged = _land_in_slices(spark, sf01, "card_txn", "ingested_at", 4)
    table = tempfile.mkdtemp(prefix="stream-clean-")
    for i in (1, 2):
        _release(staged, folder, i)
    jobs.ingest_clean(spark, folder, table, max_files_per_trigger=1)
    for i in (3, 4):
        _release(staged, folder, i)
    jobs.ingest_clean(spark, folder, table, max_files_per_trigger=1)
    final = jobs.ingest_clean(spark, folder, table)
    expected = common.clean(spark, sf01)
    assert sorted(final.collect()) == sorted(expected.select(*final.columns).collect())


def test_class_and_hourly_counts_after_restart(spark, sf01):
    folder, staged = _land_in_slices(spark, sf01, "card_txn", "ingested_at", 3)
    counts_dir, hourly_dir = tempfile.mkdtemp(), tempfile.mkdtemp()
    _release(staged, folder, 1)
    jobs.class_counts(spark, folder, counts_dir, 1)
    jobs.hourly_class_counts(spark, folder, hourly_dir, 1)
    for i in (2, 3):
        _release(staged, folder, i)
    counts = {r["class"]: r.payments for r in jobs.class_counts(spark, folder, counts_dir, 1).collect()}
    raw = spark.read.parquet(os.path.join(sf01, "card_txn.parquet"))
    expected = {r["class"]: r.n for r in raw.groupBy("class").agg(F.countDistinct("txn_id").alias("n")).collect()}
    assert counts == expected
    hourly = {r.event_hour: (r.payments, r.fraud, r.unlabelled)
              for r in jobs.hourly_class_counts(spark, folder, hourly_dir, 1).collect()}
    batch = raw.dropDuplicates(["txn_id"]).groupBy((F.floor(F.col("time") / 3600)).cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("p"), F.count_if(F.col("class") == 1).alias("f"),
        F.count_if(F.col("class").isNull()).alias("u"))
    assert hourly == {r.h: (r.p, r.f, r.u) for r in batch.collect()}


def test_score_monitor_equals_batch_confusion(spark, sf01):
    folder, staged = _land_in_slices(spark, sf01, "model_scores", "scored_at", 2)
    table = tempfile.mkdtemp()
    labels = spark.read.schema(schemas.CARD_TXN).parquet(os.path.join(sf01, "card_txn.parquet"))
    _release(staged, folder, 1)
    jobs.score_monitor(spark, folder, labels, table, 1)
    _release(staged, folder, 2)
    got = jobs.score_monitor(spark, folder, labels, table, 1)
    scores = spark.read.parquet(os.path.join(sf01, "model_scores.parquet"))
    expected = metrics.confusion_long(metrics.confusion_counts(metrics.score_entries(scores, labels)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_compacted_reads_equal_full_folds(spark, sf01):
    folder, staged = _land_in_slices(spark, sf01, "card_txn", "ingested_at", 4)
    table = tempfile.mkdtemp(prefix="stream-compact-")
    for i in (1, 2):
        _release(staged, folder, i)
    first = jobs.ingest_clean(spark, folder, table, max_files_per_trigger=1, compact_after=1)
    first.count()
    assert os.path.isdir(os.path.join(table, "snapshots"))
    for i in (3, 4):
        _release(staged, folder, i)
    final = jobs.ingest_clean(spark, folder, table, max_files_per_trigger=1, compact_after=1)
    expected = common.clean(spark, sf01)
    assert sorted(final.collect()) == sorted(expected.select(*final.columns).collect())
    again = jobs.ingest_clean(spark, folder, table, compact_after=1)
    assert sorted(again.collect()) == sorted(final.collect())
