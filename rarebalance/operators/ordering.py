"""Ranks, positions and running totals that never put a whole group in one task.

A window partitioned by a class, a model or a column puts nearly the whole table in one task when
one group dominates, which is the normal case for a rare-class table. These helpers split every
group into buckets first: counts per bucket are small, their running offsets are cheap, and only
the rows of one bucket are ever ordered together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebalance.functions.random import uniform

# Buckets for hash-ordered positions: the offsets table has at most this many rows, a proven
# bound that makes broadcasting it safe, and each bucket holds about rows / 2^20 rows.
POSITION_BUCKETS = 1 << 20

# Buckets per group for value-ordered running totals, cut at approximate quantiles.
VALUE_BUCKETS = 256

# Accuracy of the sketch that brackets exact quantiles: it misses a rank by at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def seeded_positions(df: DataFrame, keys: Sequence[str | Column], seed: int, salt: str = "shuffle",
                     position_col: str = "position", buckets: int = POSITION_BUCKETS) -> DataFrame:
    """Number the rows 0 ... n-1 in a seeded random order that depends only on the seed and keys.

    ``keys`` must identify rows uniquely. The order is by (hash of seed, salt and keys, keys). Rows
    are hashed into buckets, bucket sizes become offsets, and rows are ranked only within buckets,
    so no task holds more than one bucket. Partitioning and input order do not change the result.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    u = uniform(seed, salt, *key_cols)
    tagged = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    for i, k in enumerate(key_cols):
        tagged = tagged.withColumn(f"_k{i}", k)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b",
        (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"),
    )
    within = Window.partitionBy("_b").orderBy("_u", *[f"_k{i}" for i in range(len(key_cols))])
    ranked = tagged.join(F.broadcast(offsets), "_b").withColumn(
        position_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long")
    )
    return ranked.drop("_u", "_b", "_off", *[f"_k{i}" for i in range(len(key_cols))])


def class_quotas(counts: dict, share: float) -> dict:
    """Rows per class for a stratified sample of ``ceil(share * n)`` rows.

    Each class gets ``floor(n_c * n_test / n)``; rows still missing go one each to the classes with
    the largest fractional parts, the smaller label first among equal parts.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(share * n)
    exact = {c: k * n_test / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label_col: str, id_col: str, test_share: float = 0.2,
                     seed: int = 42, split_col: str = "split",
                     buckets: int = POSITION_BUCKETS) -> DataFrame:
    """Tag each row 'train' or 'test' with exact per-class test quotas, seeded by the row ids.

    Within a class, the test rows are those first in the order of (hash of seed and id, id). Only
    class counts reach the driver. Rows are bucketed by their hash; each class's bucket histogram
    locates the one bucket that holds its cut, and only that bucket's rows are ranked. Every other
    row is decided by a comparison with the cut bucket, with no shuffle of the rows themselves.
    """
    label = F.col(f"`{label_col}`")
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(counts, test_share)
    u = uniform(seed, "split", F.col(f"`{id_col}`"))
    tagged = (df.withColumn("_u", u)
              .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
              .withColumn("_lbl", label))
    quota_df = df.sparkSession.createDataFrame(
        [(k, int(v)) for k, v in quotas.items() if k is not None and v > 0],
        f"_lbl {df.schema[label_col].dataType.simpleString()}, _quota long",
    )
    hist = tagged.groupBy("_lbl", "_b").agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy("_lbl").orderBy("_b")
    cuts = (hist.join(F.broadcast(quota_df), "_lbl")
            .withColumn("_cum", F.sum("_n").over(per_class))
            .filter((F.col("_cum") - F.col("_n") < F.col("_quota")) & (F.col("_cum") >= F.col("_quota")))
            .select("_lbl", F.col("_b").alias("_cut"),
                    (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    joined = tagged.join(F.broadcast(cuts), ["_lbl"], "left")
    decided = joined.filter(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        split_col,
        F.when(F.col("_cut").isNotNull() & (F.col("_b") < F.col("_cut")), F.lit("test"))
        .otherwise(F.lit("train")),
    )
    edge_order = Window.partitionBy("_lbl").orderBy("_u", f"`{id_col}`")
    edge = joined.filter(F.col("_b") == F.col("_cut")).withColumn(
        split_col,
        F.when(F.row_number().over(edge_order) <= F.col("_need"), F.lit("test")).otherwise(F.lit("train")),
    )
    return decided.unionByName(edge).drop("_u", "_b", "_lbl", "_cut", "_need")


def running_totals(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   count_cols: Sequence[str], buckets: int = VALUE_BUCKETS,
                   accuracy: int = 10000, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``count_cols`` within each group, in ascending ``value_col``.

    ``df`` must hold at most one row per group and value (aggregate first). Each group is cut into
    about ``buckets`` ranges at approximate quantiles of its values; per-bucket totals give offsets,
    and rows are ordered only within their (group, bucket). Equal values always share a bucket.
    """
    groups = _cols(group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(value_col), probs, accuracy).alias("_cuts"))
    step = math.isqrt(buckets)  # the cuts are searched in two steps of about this many
    cuts = cuts.withColumn("_every", F.filter("_cuts", lambda c, i: i % step == step - 1))
    value = F.col(value_col)
    coarse = step * F.size(F.filter("_every", lambda c: c < value))
    bucket = coarse + F.size(F.filter(F.slice("_cuts", coarse + 1, F.lit(step)), lambda c: c < value))
    tagged = df.join(cuts, list(group_cols)).withColumn("_bucket", bucket).drop("_cuts", "_every")
    totals = tagged.groupBy(*groups, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in count_cols])
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = totals.select(
        *groups, "_bucket",
        *[(F.sum(f"_t_{c}").over(by_bucket) - F.col(f"_t_{c}")).alias(f"_o_{c}") for c in count_cols])
    within = (Window.partitionBy(*groups, "_bucket").orderBy(value_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = tagged.join(offsets, [*group_cols, "_bucket"])
    for c in count_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(within))
    return out.drop("_bucket", *[f"_o_{c}" for c in count_cols])


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles by linear interpolation at position (n - 1) * p of each group's sorted values.

    ``probs`` ascend. A sketch brackets every position; each stretch of values between two brackets is
    only counted, and just the few values within a bracket are put in order. Groups of a few thousand
    values are ordered whole.
    """
    groups = list(group_cols)
    gcols = _cols(groups)
    slack = 3 / SKETCH_ACCURACY
    around = [min(1.0, max(0.0, p + side)) for p in probs for side in (-slack, slack)]
    v = F.col(f"`{value_col}`")
    brackets = df.groupBy(*gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(v, around, SKETCH_ACCURACY).alias("_marks"))
    low, high = ([F.get("_marks", F.lit(2 * i + side)) for i in range(len(probs))] for side in (0, 1))
    near = F.col("_n") <= SKETCH_ACCURACY // 2
    for a, b in zip(low, high):
        near = near | v.between(a, b)
    zone = sum((v > b).cast("int") for b in high)
    # In the order of (zone, value) a stretch that is only counted comes before the bracket above it.
    counts = df.join(brackets, groups).groupBy(*gcols, "_n", zone.alias("_zone"), F.when(near, v).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    upward = Window.partitionBy(*gcols).orderBy("_zone", F.col("_v").asc_nulls_first())
    ranked = counts.withColumn("_end", F.sum("_c").over(upward)).where(F.col("_v").isNotNull())
    at = []
    for i, p in enumerate(probs):
        position = (F.col("_n") - 1) * F.lit(float(p))
        at += [F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v"))).alias(f"_{side}{i}")
               for side, rank in (("lo", F.floor(position)), ("hi", F.ceil(position)))]
    found = ranked.groupBy(*gcols, "_n").agg(*at)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        position = (F.col("_n") - 1) * F.lit(float(p))
        below, above, share = F.col(f"_lo{i}"), F.col(f"_hi{i}"), position - F.floor(position)
        out.append(F.when(share == 0, below).otherwise(below + (above - below) * share).alias(name))
    return found.select(*gcols, *out)
