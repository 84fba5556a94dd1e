"""Values at the edges: far-out numbers, packed scores, very large counts, text with breaks and spaces."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.functions import parse_number
from rarebalance.operators.metrics import approx_roc_auc, roc_auc, score_counts
from rarebalance.streaming.jobs import hourly_class_counts


def test_a_trailing_line_break_is_no_number(spark):
    df = spark.createDataFrame([("7",), (" 7 ",), ("7\n",), ("inf\n",), ("-inf",)], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == [7.0, 7.0, None, None, float("-inf")]


def test_roc_auc_of_very_many_entries(spark):
    counts = spark.createDataFrame([("m", 0.2, 0, 400_000_000_000), ("m", 0.8, 700_000_000, 0)],
                                   "model string, score double, pos long, neg long")
    assert roc_auc(counts).first().roc_auc == 1.0


def test_approximate_auc_of_scores_packed_near_zero(spark):
    rows = spark.range(20_000).select(F.lit("m").alias("model"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    noise = F.rand(3) * 1e-6 + F.col("label") * 3e-7
    entries = rows.withColumn("score", F.when(F.rand(4) < 0.3, 2e-7).otherwise(noise)).cache()
    exact = roc_auc(score_counts(entries)).first().roc_auc
    assert approx_roc_auc(entries).first().roc_auc == pytest.approx(exact, abs=1e-3)


def test_hours_are_complete_in_any_file_order(spark):
    folder = tempfile.mkdtemp()
    for k, hour in enumerate((47, 46, 45, 5)):
        row = spark.range(1).select(F.lit(k).cast("long").alias("txn_id"), F.lit(hour * 3600.0).alias("time"), F.lit(0).alias("class"))
        for f in schemas.CARD_TXN.fields:
            if f.name not in row.columns:
                row = row.withColumn(f.name, F.lit(None).cast(f.dataType))
        row.select(*[f.name for f in schemas.CARD_TXN.fields]).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    got = hourly_class_counts(spark, f"{folder}/in", f"{folder}/state", max_files_per_trigger=1)
    assert sorted(r.event_hour for r in got.collect()) == [5, 45, 46, 47]
