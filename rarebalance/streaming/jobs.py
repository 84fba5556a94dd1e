"""Streaming ingest, cleaning, counting and monitoring of payments and scoring logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebalance import schemas, workspace
from rarebalance.operators.clean import complete, normalize_export
from rarebalance.sources.csv import read_csv_table
from rarebalance.sources.tables import require_columns
from rarebalance.streaming.changelog import COMPACT_AFTER, batch_writer, current

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly ``<data_dir>/<name>.parquet``, usable as a streaming file source."""
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


def _prepare(spark: SparkSession) -> None:
    """Keep large state in RocksDB unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get("rarebalance.stateStore.keepDefault", "false") != "true":
        current = spark.conf.get(key, None) or ""
        if not current or "HDFSBackedStateStoreProvider" in current:
            spark.conf.set(key, ROCKSDB)


def file_source(spark: SparkSession, path: str, schema: T.StructType, required,
            max_files: int | None) -> DataFrame:
    """A file stream with a declared schema, after checking the landed files have the required columns."""
    require_columns(spark.read.parquet(path).columns, required, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_stream(df: DataFrame, table_dir: str, mode: str = "update", state_partitions: int | None = None) -> None:
    """Run the stream until the landed input is consumed, keeping state under ``table_dir``.

    A stateful stream fixes its number of state partitions when it first starts (the checkpoint
    keeps it across restarts). It is sized here for the state, by default the cluster's
    parallelism, rather than inherited from the batch shuffle setting.
    """
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = (df.writeStream.outputMode(mode).foreachBatch(batch_writer(f"{table_dir}/changes"))
                 .option("checkpointLocation", f"{table_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()


def ingest_clean(spark: SparkSession, source: str, table_dir: str,
                 max_files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Clean payments continuously: complete rows only, one per distinct data row, smallest txn_id.

    State holds the smallest id per data row; every batch emits the rows whose id appeared or fell,
    so the cleaned table is the smallest id per data row over the changelog. Returns that table.
    """
    _prepare(spark)
    stream = file_source(spark, source, schemas.CARD_TXN, schemas.REQUIRED, max_files_per_trigger)
    data = schemas.DATA_COLUMNS
    cleaned = stream.filter(complete(stream, data)).groupBy(*data).agg(F.min("txn_id").alias("txn_id"))
    run_stream(cleaned, table_dir)
    schema = T.StructType([*[f for f in schemas.CARD_TXN.fields if f.name in data],
                           T.StructField("txn_id", T.LongType())])

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*data).agg(F.min("txn_id").alias("txn_id"))

    return current(spark, table_dir, schema, fold, compact_after).select("txn_id", *data)


def class_counts(spark: SparkSession, source: str, table_dir: str,
                 max_files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Running count of distinct payments per class label (NULL its own label)."""
    _prepare(spark)
    stream = file_source(spark, source, schemas.CARD_TXN, ["txn_id", schemas.LABEL], max_files_per_trigger)
    counts = stream.dropDuplicates(["txn_id"]).groupBy(schemas.LABEL).agg(F.count(F.lit(1)).alias("payments"))
    run_stream(counts, table_dir)
    return current(spark, table_dir, "class int, payments long",
                   lambda rows: rows.groupBy(schemas.LABEL).agg(F.max("payments").alias("payments")),
                   compact_after)


def hourly_class_counts(spark: SparkSession, source: str, table_dir: str,
                        max_files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Payments, fraud and unlabelled payments per hour of event time, however late a row arrives.

    Files may land in any order, so no watermark closes an hour. The state holds one row per hour
    and the payment ids seen so far, in RocksDB.
    """
    _prepare(spark)
    stream = file_source(spark, source, schemas.CARD_TXN, ["txn_id", "time", schemas.LABEL], max_files_per_trigger)
    hour = F.floor(F.col("time") / 3600).cast("int").alias("event_hour")
    hourly = stream.dropDuplicates(["txn_id"]).groupBy(hour).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col(schemas.LABEL) == 1).alias("fraud"),
        F.count_if(F.col(schemas.LABEL).isNull()).alias("unlabelled"))
    run_stream(hourly, table_dir)
    final = current(spark, table_dir, "event_hour int, payments long, fraud long, unlabelled long",
                    lambda rows: rows.groupBy("event_hour").agg(
                        *[F.max(c).alias(c) for c in ("payments", "fraud", "unlabelled")]), compact_after)
    labelled = F.col("payments") - F.col("unlabelled")
    return final.select("event_hour", "payments", "fraud", "unlabelled",
                        F.when(labelled == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("fraud") / labelled).alias("fraud_rate"))


def score_monitor(spark: SparkSession, source: str, labels: DataFrame, table_dir: str,
                  max_files_per_trigger: int | None = None, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Confusion counts per model as scoring-log entries arrive; labels come from the payments table.

    Replayed entries (same score_id) count once; entries without a score or a 0/1 label are left out.
    """
    _prepare(spark)
    stream = file_source(spark, source, schemas.MODEL_SCORES, ["score_id", "model", "txn_id", "score"],
                     max_files_per_trigger)
    label_of = (labels.filter(F.col(schemas.LABEL).isin(0, 1))
                .groupBy("txn_id").agg(F.min(schemas.LABEL).alias("actual")))
    scored = stream.filter(F.col("score").isNotNull()).dropDuplicates(["score_id"]).join(label_of, "txn_id")
    counts = scored.groupBy("model", "actual", (F.col("score") > 0.5).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    run_stream(counts, table_dir)
    final = current(spark, table_dir, "model string, actual int, predicted int, count long",
                    lambda rows: rows.groupBy("model", "actual", "predicted").agg(F.max("count").alias("count")),
                    compact_after)
    cells = F.expr("stack(4, 0, 0, 0, 1, 1, 0, 1, 1) as (actual, predicted)")
    grid = final.select("model").distinct().select("model", cells)
    return grid.join(final, ["model", "actual", "predicted"], "left").select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def normalize_export_stream(spark: SparkSession, source: str, output_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Normalise export records as they land and append them to a CSV folder, exactly once.

    The file sink commits each batch's files in its own log, so a replayed batch never adds rows
    twice; reading the folder back returns only committed files.
    """
    stream = file_source(spark, source, schemas.TXN_EXPORT_RAW, ["record_no"], max_files_per_trigger)
    normal = normalize_export(stream)
    query = (normal.writeStream.format("csv").option("header", True)
             .option("checkpointLocation", f"{output_dir}/_checkpoint")
             .outputMode("append").trigger(availableNow=True).start(f"{output_dir}/data"))
    query.awaitTermination()
    return read_csv_table(spark, f"{output_dir}/data", normal.schema).select(*normal.columns)


# Jobs over the stored tables, each keeping its state under the shared output folder.

def stream_ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txn ingested as a stream and cleaned continuously; returns the current cleaned table."""
    return ingest_clean(spark, file_glob(data_dir, "card_txn"),
                        workspace.output_path(spark, "stream_clean", data_dir))


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments per class label, kept current as card_txn streams in."""
    return class_counts(spark, file_glob(data_dir, "card_txn"),
                        workspace.output_path(spark, "stream_class_counts", data_dir))


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and fraud per event hour as card_txn streams in, rows up to 36 hours late."""
    return hourly_class_counts(spark, file_glob(data_dir, "card_txn"),
                               workspace.output_path(spark, "stream_hourly_class_counts", data_dir))


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model as model_scores streams in, labelled from card_txn."""
    labels = spark.read.schema(schemas.CARD_TXN).parquet(f"{data_dir.rstrip('/')}/card_txn.parquet")
    return score_monitor(spark, file_glob(data_dir, "model_scores"), labels,
                         workspace.output_path(spark, "stream_score_monitor", data_dir))


def stream_normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_export_raw normalised as it lands and appended to a CSV folder exactly once."""
    return normalize_export_stream(spark, file_glob(data_dir, "txn_export_raw"),
                                   workspace.output_path(spark, "stream_normalize_export", data_dir))


# Check SQL (DuckDB): once everything has arrived, each stream equals a batch query.

STREAM_CLASS_COUNTS_SQL = 'SELECT "class", count(DISTINCT txn_id) AS payments FROM card_txn GROUP BY "class"'

STREAM_HOURLY_CLASS_COUNTS_SQL = (
    'WITH d AS (SELECT DISTINCT txn_id, "time", "class" FROM card_txn), '
    'h AS (SELECT floor("time" / 3600)::INTEGER AS event_hour, count(*) AS payments, '
    'count(*) FILTER (WHERE "class" = 1) AS fraud, count(*) FILTER (WHERE "class" IS NULL) AS unlabelled '
    "FROM d GROUP BY ALL) SELECT *, CASE WHEN payments - unlabelled = 0 THEN NULL "
    "ELSE fraud / (payments - unlabelled) END AS fraud_rate FROM h")
