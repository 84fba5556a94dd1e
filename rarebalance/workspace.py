"""Where jobs write their tables and cut lineage.

Jobs write under a shared folder that every executor can reach. The folder is, in order of
preference, the session setting ``rarebalance.output.dir``, or a ``rarebalance`` folder inside the
cluster's ``spark.checkpoint.dir``. On a local master with neither set, a fresh temporary folder is
made and registered as the checkpoint folder, since there the driver's disk is the whole cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "rarebalance.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, created on a local master when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors "
            f"or set {OUTPUT_DIR_CONF}"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rarebalance-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their named tables."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/rarebalance"


def output_path(spark: SparkSession, name: str, scope: str | None = None) -> str:
    """Location of the named output table, replaced on every write.

    ``scope`` (usually the input folder) keeps outputs and stream checkpoints of different inputs
    apart, so a stream over one folder never resumes from the state of another.
    """
    if scope is None:
        return f"{output_root(spark)}/{name}"
    tag = hashlib.sha1(scope.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for an intermediate table of this run."""
    return f"{output_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared location and read it back.

    This cuts lineage the way a reliable checkpoint does, but keeps the table's schema and lets
    later stages prune columns and push filters into the scan. Lost executors cost only a re-read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

