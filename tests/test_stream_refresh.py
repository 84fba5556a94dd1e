"""Scheduled balancing of a stream: stops lose, double and change no run."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

from rarebalance import schemas
from rarebalance.operators.clean import clean_payments
from rarebalance.streaming.refresh import STREAM_SMOTE_REFRESH_SQL, refresh_balance
from tests.oracle import assert_same_rows
from tests.test_streaming import _land_in_slices, _release


def test_restarted_runs_match_duckdb_sql(spark, sf001):
    folder, staged = _land_in_slices(spark, sf001, "card_txn", "ingested_at", 2)
    table = tempfile.mkdtemp(prefix="refresh-")
    _release(staged, folder, 1)  # ends within a stretch, whose run must be held again later
    early = {r.run_at: r for r in refresh_balance(spark, folder, table).collect()}
    _release(staged, folder, 2)
    runs = refresh_balance(spark, folder, table)
    assert_same_rows(runs, sf001, STREAM_SMOTE_REFRESH_SQL)
    rows = {r.run_at: r for r in runs.collect()}
    assert all(rows[at] == early[at] for at in sorted(early)[:-1])
    last = rows[max(rows)]
    balanced = spark.read.parquet(f"{table}/balanced").groupBy(schemas.LABEL).count().collect()
    assert sum(r["count"] for r in balanced if r[schemas.LABEL] in (0, 1)) == last.total


def test_later_runs_write_only_new_and_changed_payments(spark):
    """Payments made up for the test: 20 in each of three stretches, two of them sent again with a smaller id."""
    draw, start = random.Random(3), datetime(2026, 3, 2)
    rows = [{"txn_id": 100 + i, "card_id": 1, "class": int(i % 4 == 0), "ingested_at": start + timedelta(hours=6 * (i // 20)),
             **{f: draw.random() for f in schemas.FEATURES}} for i in range(60)]
    rows.append({**rows[1], "txn_id": 7, "ingested_at": rows[25]["ingested_at"]})
    rows.append({**rows[4], "txn_id": 8, "ingested_at": rows[45]["ingested_at"]})
    folder, table = tempfile.mkdtemp(prefix="payments-"), tempfile.mkdtemp(prefix="refresh-")
    spark.createDataFrame([tuple(r.get(c) for c in schemas.CARD_TXN.names) for r in rows], schemas.CARD_TXN) \
        .write.mode("append").parquet(folder)
    runs = refresh_balance(spark, folder, table, k=2).orderBy("run_at").collect()
    assert [(r.common, r.rare, r.added) for r in runs] == [(15, 5, 10), (30, 10, 20), (45, 15, 30)]
    balanced = spark.read.parquet(f"{table}/balanced")
    known = balanced.filter("txn_id IS NOT NULL").drop("part")
    expected = clean_payments(spark.read.parquet(folder))
    assert sorted(known.select(expected.columns).collect()) == sorted(expected.collect())
    parts = {r.part: r["count"] for r in balanced.groupBy("part").count().collect()}
    ends = [(start + timedelta(hours=h)).isoformat() for h in (6, 12, 18)]
    assert parts == {f"until-{ends[0]}": 18, f"until-{ends[1]}": 20, f"until-{ends[2]}": 20, "resent": 2, "added": 30}
