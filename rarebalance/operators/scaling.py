"""Standardisation with the mean and population standard deviation of fitting rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Per-feature centre and scale; a zero or undefined deviation is stored as 1."""

    means: dict
    stds: dict

    def transform(self, df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
        """Replace each feature x by (x - mean) / std, keeping all other columns."""
        feats = set(features if features is not None else self.means)
        out = []
        for name in df.columns:
            c = F.col(f"`{name}`")
            if name in feats:
                c = ((c - F.lit(self.means[name])) / F.lit(self.stds[name])).alias(name)
            out.append(c)
        return df.select(out)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a :class:`Scaler` in one aggregate; only 2 numbers per feature reach the driver."""
    aggs = []
    for i, name in enumerate(features):
        c = F.col(f"`{name}`")
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means, stds = {}, {}
    for i, name in enumerate(features):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means[name] = float(m) if m is not None else 0.0
        stds[name] = float(s) if s not in (None, 0.0) and s == s else 1.0
    return Scaler(means, stds)
