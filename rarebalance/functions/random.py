"""Reproducible randomness derived from row identity.

``rand(seed)`` changes with the number of partitions, so a lost and recomputed task, or the same
job on a different cluster, would draw different numbers. Every random choice here is instead a
hash of the seed, a purpose tag (the salt) and the row's identifying columns, which makes results
depend only on the data and the seed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """A number in [0, 1) that is a fixed function of (seed, salt, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53)))


def hash_bucket(seed: int, salt: str, buckets: int, *keys: str | Column) -> Column:
    """A bucket in [0, buckets) taken from the same hash as :func:`uniform`."""
    return F.floor(uniform(seed, salt, *keys) * F.lit(buckets)).cast("int")


# Counter-based generator used inside Arrow batches, where each row needs many draws.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix64(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> np.uint64(30))) * _M1
    z = (z ^ (z >> np.uint64(27))) * _M2
    return z ^ (z >> np.uint64(31))


def uniforms_for_ids(seed: int, stream: int, ids: np.ndarray, width: int) -> np.ndarray:
    """A (len(ids), width) array of uniforms in (0, 1), fixed by (seed, stream, id, column).

    It is a SplitMix64 finaliser applied to a counter, so any batch of ids gives the same numbers
    however the ids are split across tasks.
    """
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed) * _GOLDEN + np.uint64(stream))
        ids64 = ids.astype(np.int64).view(np.uint64)
        counters = (ids64[:, None] * np.uint64(width) + np.arange(width, dtype=np.uint64)[None, :])
        z = _mix64(counters * _GOLDEN + base)
    # 53 random bits, shifted by half a step so that 0 never occurs.
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
