"""Fraud probabilities for payments as they arrive, from a forest fitted once on earlier payments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance import schemas, workspace
from rarebalance.functions.numbers import finite
from rarebalance.operators import forest
from rarebalance.operators.clean import clean_payments, with_finite_features
from rarebalance.operators.scaling import Scaler, fit_scaler
from rarebalance.streaming import jobs
from rarebalance.streaming.changelog import COMPACT_AFTER, current, read_or_empty

FEATURES = schemas.FEATURES
DAY = 86400
_FITS = "model string, means map<string,double>, stds map<string,double>"


def saved_forest(train: DataFrame, model_dir: str) -> tuple[forest.Forest, Scaler]:
    """The forest and scaler kept under ``model_dir``, fitted on ``train`` and saved if there are none.

    The row that names a saved forest is written last, so a fit that was interrupted is done again.
    """
    spark = train.sparkSession
    fits = spark.createDataFrame([], _FITS).schema
    known = read_or_empty(spark, f"{model_dir}/fits", fits).orderBy("model").first()
    if known is None:
        train = workspace.materialize(train, "first-payments")
        scaler = fit_scaler(train, FEATURES)
        path = f"{model_dir}/forest-{uuid.uuid4().hex}"
        forest.train_forest(scaler.transform(train, FEATURES), FEATURES).save(spark, path)
        spark.createDataFrame([(path, scaler.means, scaler.stds)], fits).write.mode("append").parquet(f"{model_dir}/fits")
        known = read_or_empty(spark, f"{model_dir}/fits", fits).orderBy("model").first()
    return forest.load_forest(spark, known["model"]), Scaler(known["means"], known["stds"])


def score_payments(spark: SparkSession, source: str, train: DataFrame, table_dir: str, start: float = DAY,
                   max_files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Score payments with a ``time`` of ``start`` or more as they arrive, labelled or not.

    ``train`` holds clean payments from before ``start``; it is used at the first start only, and every
    restart scores with the same saved forest. Returns ``txn_id``, ``probability`` and ``prediction``, one row
    per payment however often it was sent. Both are NULL for payments with a missing, NaN or infinite
    feature. Scoring keeps no state: a re-sent payment gets the same probability, and reading folds the two.
    """
    model, scaler = saved_forest(train, f"{table_dir}/model")
    stream = jobs.file_source(spark, source, schemas.CARD_TXN, ["txn_id", *FEATURES], max_files_per_trigger)
    arrived = stream.filter(F.col("time") >= start)
    usable = F.lit(True)
    for name in FEATURES:
        usable = usable & finite(F.col(name))
    # The forest takes no missing values, so unusable rows pass through it as zeros.
    rows = arrived.withColumn("_usable", usable)
    rows = rows.select("txn_id", "_usable", *[F.when(F.col("_usable"), F.col(f)).otherwise(0.0).alias(f) for f in FEATURES])
    scored = forest.predict(model, scaler.transform(rows, FEATURES), FEATURES, keep=["txn_id", "_usable"])
    jobs.run_stream(scored.select("txn_id", *[F.when(F.col("_usable"), F.col(c)).alias(c) for c in ("probability", "prediction")]),
              table_dir, mode="append")
    return current(spark, table_dir, "txn_id long, probability double, prediction int",
                   lambda rows: rows.groupBy("txn_id").agg(F.max("probability").alias("probability"),
                                                           F.max("prediction").alias("prediction")), compact_after)


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud forest on the first day's payments and score later ones as card_txn streams in."""
    source = jobs.file_glob(data_dir, "card_txn")
    first_day = spark.read.schema(schemas.CARD_TXN).parquet(source).filter(F.col("time") < DAY)
    return score_payments(spark, source, with_finite_features(clean_payments(first_day)),
                          workspace.output_path(spark, "stream_score_payments", data_dir))
