"""Privacy of delivered synthetic rows: do they repeat, or nearly repeat, a real fraud payment?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance import schemas, workspace
from rarebalance.operators.clean import with_finite_features
from rarebalance.operators.closest import closest_rows
from rarebalance.operators.scaling import fit_scaler
from rarebalance.plans.common import CLEAN_FINITE_SQL, clean_finite, finite_sql, generated

FEATURES = schemas.FEATURES


def privacy_by_batch(real: DataFrame, synthetic: DataFrame, block_rows: int = 2048) -> DataFrame:
    """Per ``batch_id`` of ``synthetic``: rows, copies, too_close and mean_distance to the closest real row.

    ``real`` holds distinct rows with finite features and a ``txn_id``, two at least. A row is too close
    if its closest real row is nearer to it than to any other real row: it then gives away that one
    payment rather than what payments have in common. Distances are taken on features standardised by the
    real rows. Synthetic rows with a missing, NaN or infinite feature count in ``rows`` only.
    """
    real = workspace.materialize(real.select("txn_id", *FEATURES), "real-rows")
    if len(real.take(2)) < 2:
        raise ValueError("at least two real rows with finite features are needed to judge closeness")
    scaler = fit_scaler(real, FEATURES)
    rows = synthetic.select("batch_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    rows = workspace.materialize(rows.withColumn("qid", F.monotonically_increasing_id()), "synthetic-rows")
    scaled = scaler.transform(real, FEATURES)
    found = closest_rows(scaler.transform(with_finite_features(rows), FEATURES),
                         scaled.withColumnRenamed("txn_id", "nid"), FEATURES, block_rows)
    spacing = closest_rows(scaled.withColumnRenamed("txn_id", "qid"), scaled.withColumnRenamed("txn_id", "nid"),
                           FEATURES, block_rows, others=True).select(F.col("qid").alias("nid"), F.col("distance").alias("spacing"))
    copies = rows.join(real.select(*FEATURES), FEATURES, "left_semi").select("qid", F.lit(1).alias("copy"))
    judged = rows.select("batch_id", "qid").join(found.join(spacing, "nid"), "qid", "left").join(copies, "qid", "left")
    return judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("copy").alias("copies"),
        F.count_if(F.col("distance") < F.col("spacing")).alias("too_close"), F.avg("distance").alias("mean_distance"))


def synthetic_privacy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered batch, how many rows copy a real fraud payment or lie suspiciously close to one."""
    real = clean_finite(spark, data_dir)
    return privacy_by_batch(real.filter(F.col(schemas.LABEL) == 1), generated(spark, data_dir))


# The same result in DuckDB SQL, by comparing all pairs.

_SCALES = ", ".join(f'CASE WHEN stddev_pop("{f}") > 0 THEN stddev_pop("{f}") ELSE 1 END AS "{f}"' for f in FEATURES)


def _distance_sql(a: str, b: str) -> str:
    return "sqrt(" + " + ".join(f'(({a}."{f}" - {b}."{f}") / s."{f}") ** 2' for f in FEATURES) + ")"


SYNTHETIC_PRIVACY_CHECK_SQL = f"""
WITH real AS (SELECT * FROM ({CLEAN_FINITE_SQL}) WHERE "class" = 1),
s AS (SELECT {_SCALES} FROM real),
spacing AS (SELECT a.txn_id, min({_distance_sql("a", "b")}) AS spacing
            FROM real a JOIN real b ON a.txn_id <> b.txn_id, s GROUP BY a.txn_id),
g AS (SELECT *, row_number() OVER () AS qid FROM generated_txn),
d AS (SELECT g.qid, r.txn_id, {_distance_sql("g", "r")} AS distance,
             {" AND ".join(f'g."{f}" = r."{f}"' for f in FEATURES)} AS same
      FROM g, real r, s WHERE {" AND ".join(finite_sql(f'g."{f}"') for f in FEATURES)}),
n AS (SELECT qid, min(distance) AS distance, arg_min(txn_id, (distance, txn_id)) AS txn_id, bool_or(same) AS copy
      FROM d GROUP BY qid)
SELECT g.batch_id, count(*) AS "rows", count(*) FILTER (WHERE n.copy) AS copies,
       count(*) FILTER (WHERE n.distance < spacing.spacing) AS too_close, avg(n.distance) AS mean_distance
FROM g LEFT JOIN n USING (qid) LEFT JOIN spacing USING (txn_id) GROUP BY g.batch_id"""
