"""Gaussian kernel density curves on a fixed grid, computed as partial sums per task.

Pairing every value with every grid point would multiply the rows by the grid size. Instead each
Arrow batch adds its values' kernels onto the grid with NumPy and emits one partial sum per grid
point; Spark then sums the partials. Repeated values are counted first and weighted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partial_sums(group_cols: Sequence[str], points: int):
    keys = list(group_cols)

    def per_batch(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                lo, step, h = float(part["_lo"].iloc[0]), float(part["_step"].iloc[0]), float(part["_h"].iloc[0])
                grid = lo + step * np.arange(points, dtype=np.float64)
                v = part["value"].to_numpy(dtype=np.float64)
                w = part["_w"].to_numpy(dtype=np.float64)
                total = np.zeros(points)
                chunk = max(1, 2_000_000 // points)
                for s in range(0, v.shape[0], chunk):
                    z = (grid[None, :] - v[s:s + chunk, None]) / h
                    total += (w[s:s + chunk, None] * np.exp(-0.5 * z * z)).sum(axis=0)
                frame = pd.DataFrame({"point": np.arange(points, dtype=np.int32), "_sum": total})
                key = key if isinstance(key, tuple) else (key,)
                for name, value in zip(keys, key):
                    frame.insert(0, name, value)
                yield frame[[*keys, "point", "_sum"]]

    return per_batch


def kde_curve(long: DataFrame, group_cols: Sequence[str], points: int, extend: float) -> DataFrame:
    """Density per group at ``points`` evenly spaced x from min - extend*range to max + extend*range.

    Bandwidth is h = sample std * n^(-1/5) (Scott's rule). Groups with fewer than 2 values or zero
    spread give no rows. Returns group columns, point, x and density, plus the group's n and h.
    """
    groups = list(group_cols)
    v = F.col("value")
    stats = long.groupBy(*groups).agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_sd"),
                                      F.min(v).alias("_min"), F.max(v).alias("_max"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_sd") > 0)).select(
        *groups, "_n",
        (F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h"),
        (F.col("_min") - extend * (F.col("_max") - F.col("_min"))).alias("_lo"),
        (F.col("_max") + extend * (F.col("_max") - F.col("_min"))).alias("_hi"))
    stats = stats.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    weighted = long.groupBy(*groups, "value").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    # One stats row per feature and source: small enough to broadcast.
    joined = weighted.join(F.broadcast(stats), groups).select(*groups, "value", "_w", "_lo", "_step", "_h")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in joined.schema.fields if f.name in groups) + ", point int, _sum double"
    partial = joined.mapInPandas(_partial_sums(groups, points), schema)
    sums = partial.groupBy(*groups, "point").agg(F.sum("_sum").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    x = F.when(F.col("point") == points - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("point") * F.col("_step"))
    return sums.join(F.broadcast(stats), groups).select(
        *groups, "point", x.alias("x"), (F.col("_sum") / norm).alias("density"))
