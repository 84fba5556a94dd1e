"""Idempotent micro-batch output: one folder per batch id, folded into the current table on read.

Folding every batch on every read would grow without end, so readers compact: once enough batches
have arrived since the last snapshot, the folded table is written as a new snapshot and recorded in
a small manifest table. A reader then folds the latest snapshot with the later batches only, which
partition pruning on the batch id keeps cheap. Nothing is deleted; old folders can be expired by
the table's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# New batches after which a read writes a fresh snapshot.
COMPACT_AFTER = 20


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to ``<table_dir>/batch_id=<id>``.

    A replayed batch id replaces its own folder, so a batch is never counted twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no folder yet: nothing has been written
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def changes(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Every row written so far, with the batch id that wrote it."""
    schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, table_dir, with_batch)


def current(spark: SparkSession, table_dir: str, schema, fold: Callable[[DataFrame], DataFrame],
            compact_after: int = COMPACT_AFTER) -> DataFrame:
    """The table as of the last batch: ``fold`` over the latest snapshot and the later batches.

    ``fold`` must give the same result when applied again to its own output joined with more rows
    (a minimum, a maximum or a latest value per key). Writes a new snapshot when at least
    ``compact_after`` batches have arrived since the last one.
    """
    log = changes(spark, f"{table_dir}/changes", schema)
    manifest = read_or_empty(spark, f"{table_dir}/snapshots/_manifest", T.StructType(
        [T.StructField("upto", T.LongType()), T.StructField("path", T.StringType())]))
    latest = manifest.orderBy(F.desc("upto")).limit(1).collect()
    upto = latest[0]["upto"] if latest else -1
    newer = log.filter(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    rows = newer if not latest else spark.read.schema(newer.schema).parquet(latest[0]["path"]).unionByName(newer)
    folded = fold(rows)
    stats = log.filter(F.col("batch_id") > F.lit(upto)).agg(
        F.countDistinct("batch_id").alias("n"), F.max("batch_id").alias("last")).first()
    if stats["n"] >= compact_after:
        path = f"{table_dir}/snapshots/upto={stats['last']}"
        folded.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(int(stats["last"]), path)], "upto long, path string") \
            .write.mode("append").parquet(f"{table_dir}/snapshots/_manifest")
        return fold(spark.read.parquet(path))
    return folded
