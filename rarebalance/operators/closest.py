"""The closest row of one table for every row of another, exactly, without comparing all pairs.

Rows are dealt to the cells of a few pivots, each row to its closest pivot. A query row is first compared
with the cell of its own closest pivot. The distance found there rules out every cell that the triangle
inequality puts further away, and only the others are searched. Large cells, and cells that many query
rows visit, are split, so a task never holds more than a few thousand rows of either table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebalance import workspace

# Cells at most; their pivots travel with every task.
MOST_CELLS = 1024
# Bounds are loosened by this share, so that rounding never rules out the closest row.
SLACK = 1e-9


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``, in steps of bounded memory."""
    out = np.empty((len(a), len(b)))
    step = max(1, 2_000_000 // max(1, b.size))
    for start in range(0, len(a), step):
        diff = a[start:start + step, None, :] - b[None, :, :]
        out[start:start + step] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    return out


@dataclass(frozen=True)
class Cells:
    """Pivots, the number of rows in each one's cell, and their smallest and largest distance to it."""

    pivots: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def own(self, to_pivots: np.ndarray) -> np.ndarray:
        """The cell with the closest pivot among those that hold rows."""
        return np.where(self.rows > 0, to_pivots, np.inf).argmin(axis=1)

    def worth_visiting(self, to_pivots: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Which cells, a query row's own left out, may hold a row at most ``best`` away from it."""
        own = self.own(to_pivots)
        at = np.arange(len(own))
        ring = np.maximum(to_pivots - self.high, self.low - to_pivots)
        # Rows of a cell lie on their pivot's side of the plane midway to the query row's own pivot.
        apart = distances(self.pivots, self.pivots)[own]
        apart = np.where(apart > 0, apart, np.inf)
        plane = (to_pivots ** 2 - to_pivots[at, own][:, None] ** 2) / (2 * apart)
        slack = SLACK * (1 + to_pivots + to_pivots ** 2 / apart)
        wanted = (np.maximum(ring, plane) - slack <= best[:, None]) & (self.rows > 0)
        wanted[at, own] = False
        return wanted


def _fit_cells(rows: DataFrame, features: Sequence[str], block_rows: int, seed: int) -> tuple[DataFrame, Cells]:
    """The rows with their cells, and what is known of each cell."""
    count = min(MOST_CELLS, max(1, math.ceil(rows.count() / block_rows)))
    chosen = rows.orderBy(F.xxhash64(F.lit(seed), "nid"), "nid").limit(count).select(*features).collect()
    pivots = np.array([list(r) for r in chosen], dtype=np.float64).reshape(-1, len(features))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            to_pivots = distances(batch[list(features)].to_numpy(np.float64), pivots)
            cell = to_pivots.argmin(axis=1)
            yield batch.assign(cell=cell, to_pivot=to_pivots[np.arange(len(cell)), cell])

    kinds = ", ".join(f"`{f}` double" for f in features)
    members = workspace.materialize(
        rows.mapInPandas(dealt, f"nid long, {kinds}, cell long, to_pivot double"), "cells")
    known = np.zeros((3, len(pivots)))
    for r in members.groupBy("cell").agg(F.count(F.lit(1)), F.min("to_pivot"), F.max("to_pivot")).collect():
        known[:, r[0]] = r[1:]
    return members.drop("to_pivot"), Cells(pivots, *known)


def _search(visits: DataFrame, members: DataFrame, cells: Cells, features: Sequence[str],
            block_rows: int, seed: int, others: bool) -> DataFrame:
    """The closest row in each visited part of a cell: qid, nid, distance."""
    feats = list(features)
    spark = visits.sparkSession
    visits = workspace.materialize(visits, "cell-visits")
    layout = [(r["cell"], math.ceil(cells.rows[r["cell"]] / block_rows), math.ceil(r["count"] / block_rows))
              for r in visits.groupBy("cell").count().collect()]
    # One table for each side, as cogrouped sides must not share columns.
    for_queries, for_rows = (F.broadcast(spark.createDataFrame(layout, "cell long, blocks int, parts int")) for _ in range(2))
    queries = (visits.join(for_queries, "cell")
               .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "qid"), "parts").cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .drop("blocks", "parts"))
    rows = (members.join(for_rows, "cell")
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "nid"), "blocks").cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .drop("blocks", "parts"))

    def closest(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or found.empty:
            return pd.DataFrame({"qid": [], "nid": [], "distance": []})
        found = found.sort_values("nid")  # of equal distances the smaller id comes first
        far = distances(asking[feats].to_numpy(np.float64), found[feats].to_numpy(np.float64))
        qid, nid = asking["qid"].to_numpy(), found["nid"].to_numpy()
        if others:
            far[qid[:, None] == nid[None, :]] = np.inf
        best = far.argmin(axis=1)
        out = pd.DataFrame({"qid": qid, "nid": nid[best], "distance": far[np.arange(len(best)), best]})
        return out[np.isfinite(out["distance"])]

    keys = ["cell", "block", "part"]
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(closest, "qid long, nid long, distance double")


def closest_rows(queries: DataFrame, rows: DataFrame, features: Sequence[str], block_rows: int = 2048,
                 seed: int = 42, others: bool = False) -> DataFrame:
    """``qid``, ``nid`` and ``distance``: for each of ``queries`` the closest of ``rows``.

    ``queries`` has a unique ``qid``, ``rows`` a unique ``nid``, and both have finite ``features``. Equal
    distances go to the smaller ``nid``. With ``others``, a row with the query row's own id is passed over.
    Query rows are missing from the result if there is no row to find.
    """
    kinds = ", ".join(f"`{f}` double" for f in features)
    members, cells = _fit_cells(rows.select("nid", *features), features, block_rows, seed)
    if not len(cells.pivots):
        return queries.sparkSession.createDataFrame([], "qid long, nid long, distance double")

    def first_visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cells.own(distances(batch[list(features)].to_numpy(np.float64), cells.pivots)))

    def further_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            to_pivots = distances(batch[list(features)].to_numpy(np.float64), cells.pivots)
            query, cell = np.nonzero(cells.worth_visiting(to_pivots, batch["best"].fillna(np.inf).to_numpy()))
            yield batch.drop(columns="best").iloc[query].assign(cell=cell)

    queries = queries.select("qid", *features)
    visit = f"qid long, {kinds}, cell long"
    near = workspace.materialize(
        _search(queries.mapInPandas(first_visit, visit), members, cells, features, block_rows, seed, others), "near")
    near = near.groupBy("qid").agg(F.min(F.struct("distance", "nid")).alias("found"))
    bounded = queries.join(near.select("qid", F.col("found.distance").alias("best")), "qid", "left")
    far = _search(bounded.mapInPandas(further_visits, visit), members, cells, features, block_rows, seed, others)
    both = near.union(far.select("qid", F.struct("distance", "nid").alias("found")))
    return both.groupBy("qid").agg(F.min("found").alias("found")).select("qid", "found.nid", "found.distance")
