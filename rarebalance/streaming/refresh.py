"""Re-balancing of a payment stream on a schedule, each run from the payments known by then."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebalance import schemas, workspace
from rarebalance.operators.clean import clean_payments, complete, with_finite_features
from rarebalance.operators.smote import class_counts, smote_rows
from rarebalance.plans.common import COMPLETE_SQL, DATA_SQL, FINITE_SQL
from rarebalance.streaming.changelog import changes, read_or_empty
from rarebalance.streaming.jobs import file_glob, file_source, run_stream

_RUNS = "run_at timestamp_ntz, arrived long, common long, rare long, added long"

# Rows that a later run may change lie in parts of their own, which every run replaces.
_RESENT, _ADDED = "resent", "added"


def _clean(arrived: DataFrame) -> DataFrame:
    return with_finite_features(clean_payments(arrived))


def _resent_rows(arrived: DataFrame, every: str) -> DataFrame:
    """``_row`` of the data rows that arrived in more than one stretch, so that their smallest id may still fall.

    ``_row`` is a hash. Different data rows that share one are merely replaced more often than they need.
    """
    seen = arrived.filter(complete(arrived, schemas.DATA_COLUMNS)).select("_row", F.window("ingested_at", every).end.alias("_run"))
    return (seen.groupBy("_row").agg(F.min("_run").alias("_first"), F.max("_run").alias("_last"))
            .filter(F.col("_first") < F.col("_last")).select("_row"))


def _balance(known: DataFrame, balanced_dir: str, k: int, seed: int) -> tuple[int, int, int]:
    """Replace the added rows of the balanced table: its common, rare and added rows."""
    common, rare = class_counts(known, schemas.LABEL, 0, 1)
    added = known.limit(0)
    if common > rare > k:
        added = smote_rows(known, common - rare, k=k, seed=seed, rare_count=rare)
    path = f"{balanced_dir}/part={_ADDED}"
    added.write.mode("overwrite").parquet(path)
    return common, rare, known.sparkSession.read.schema(known.schema).parquet(path).count()


def _hold_runs(arrived: DataFrame, due: list[tuple[datetime, int]], table_dir: str, every: str, k: int, seed: int) -> None:
    """Hold the runs in ``due``, given in order with the number of rows that had arrived by then.

    The first one writes the whole balanced table. Each later one adds the payments that arrived since and
    replaces the rows that may differ: added ones, and payments whose copies arrived in several stretches.
    """
    spark, balanced_dir = arrived.sparkSession, f"{table_dir}/balanced"
    arrived = arrived.withColumn("_row", F.xxhash64(*schemas.DATA_COLUMNS))
    several = workspace.materialize(_resent_rows(arrived, every), "resent-rows")
    resent = workspace.materialize(arrived.join(several, "_row", "left_semi"), "resent-payments")
    since = F.lit(True)
    for i, (run_at, count) in enumerate(due):
        end = F.lit(str(run_at)).cast("timestamp_ntz")
        before = F.col("ingested_at") < end
        new = _clean(arrived.filter(since & before).join(several, "_row", "left_anti"))
        rows = (new.withColumn("part", F.lit(f"until-{run_at.isoformat()}"))
                .unionByName(_clean(resent.filter(before)).withColumn("part", F.lit(_RESENT))))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if i else "static")
         .partitionBy("part").parquet(balanced_dir))
        known = spark.read.schema(rows.schema).parquet(balanced_dir).filter(F.col("part") != _ADDED).drop("part")
        counts = _balance(known, balanced_dir, k, seed)
        spark.createDataFrame([(run_at, count, *counts)], _RUNS).write.mode("append").parquet(f"{table_dir}/runs")
        since = F.col("ingested_at") >= end


def refresh_balance(spark: SparkSession, source: str, table_dir: str, every: str = "6 hours", k: int = 5,
                    seed: int = 42, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the landed payments, then hold every run that is due: ``run_at`` and its row counts.

    A run takes place at the end of each stretch of ``every`` in which any row arrived, and uses all rows
    that arrived before it, by ``ingested_at``. It replaces the balanced table under ``table_dir``, whose column
    ``part`` is 'added' for added rows; payments that stay as they are keep their files from run to run. Added
    rows are never taken in again. With ``k`` fraud rows or fewer nothing can be added.

    A run is recorded after its table is written, with the number of rows it knew. After a stop, runs
    without a record are held, and so are those that knew too little because the stop came
    before their time was up. Whatever the stops, the result is that of a single start.
    """
    columns = ["txn_id", *schemas.DATA_COLUMNS, "ingested_at"]
    stream = file_source(spark, source, schemas.CARD_TXN, columns, max_files_per_trigger)
    run_stream(stream.select(*columns), table_dir, mode="append")
    arrived = changes(spark, f"{table_dir}/changes", T.StructType([schemas.CARD_TXN[c] for c in columns]))

    held_schema = spark.createDataFrame([], _RUNS).schema
    held = {r.run_at: r.arrived for r in read_or_empty(spark, f"{table_dir}/runs", held_schema)
            .groupBy("run_at").agg(F.max("arrived").alias("arrived")).collect()}
    known, due = 0, []
    # One row for each run of the schedule.
    for run in arrived.groupBy(F.window("ingested_at", every).end.alias("run_at")).count().orderBy("run_at").collect():
        known += run["count"]
        if held.get(run.run_at) != known:
            due.append((run.run_at, known))
    if due:
        _hold_runs(arrived, due, table_dir, every, k, seed)
    runs = read_or_empty(spark, f"{table_dir}/runs", held_schema).groupBy("run_at").agg(
        F.max_by(F.struct("common", "rare", "added"), "arrived").alias("last")).select("run_at", "last.*")
    return runs.withColumn("total", F.col("common") + F.col("rare") + F.col("added"))


def stream_smote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-balance card_txn with SMOTE every six hours as it streams in, and report every run's counts."""
    return refresh_balance(spark, file_glob(data_dir, "card_txn"),
                           workspace.output_path(spark, "stream_smote_refresh", data_dir))


# The same counts in DuckDB SQL, once everything has arrived.
STREAM_SMOTE_REFRESH_SQL = f"""
WITH runs AS (SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, ingested_at) + INTERVAL 6 HOUR AS run_at FROM card_txn),
known AS (SELECT run_at, {DATA_SQL} FROM runs JOIN card_txn ON ingested_at < run_at
          WHERE {COMPLETE_SQL} AND {FINITE_SQL} GROUP BY ALL),
counts AS (SELECT run_at, count(*) FILTER (WHERE "class" = 0) AS common, count(*) FILTER (WHERE "class" = 1) AS rare
           FROM runs LEFT JOIN known USING (run_at) GROUP BY run_at),
added AS (SELECT *, CASE WHEN rare > 5 THEN greatest(0, common - rare) ELSE 0 END AS added FROM counts)
SELECT *, common + rare + added AS total FROM added"""
