"""Centroid clustering of integer vectors over subvector dictionaries.

Vectors are kept in segments of many rows. In each segment the dimensions are cut into blocks, and a
block is stored as the list of its distinct subvectors and one code per row; blocks whose subvectors
hardly repeat are cut in half, down to single components, so nothing is rounded and nothing stored twice.
Each round computes the exact distances from every distinct subvector to the centroids once, and a
vector's distance is the sum over its codes. Sums for the new centroids come from how often each
subvector fell to each cluster. Only those sums, a few numbers for each cluster and component, leave
the segments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import pack, unpack
from rarebalance.workspace import materialize

#: Rows of a segment: enough for components to repeat, few enough for a task to hold.
SEGMENT_ROWS = 1 << 15
#: Widest block of dimensions, and the largest share of distinct subvectors worth a dictionary.
_WIDEST, _DISTINCT = 8, 0.5
#: Largest component, so that a squared distance fits into a long.
_LIMIT = (1 << 60) ** 0.5 / 8


def encode_block(part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Dictionaries (distinct rows of ``part``) and codes that together hold ``part``, left to right."""
    values, codes = np.unique(part, axis=0, return_inverse=True)
    width = part.shape[1]
    if width > 1 and len(values) > _DISTINCT * len(part):
        yield from encode_block(part[:, : width // 2])
        yield from encode_block(part[:, width // 2 :])
    else:
        yield values, codes.reshape(-1).astype(np.min_scalar_type(len(values)))


def distances(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row (down) to each centroid (across)."""
    total, at = 0, 0
    for values, codes in blocks:
        difference = values[:, None, :] - centroids[None, :, at : at + values.shape[1]]
        total = total + np.einsum("vcd,vcd->vc", difference, difference)[codes]
        at += values.shape[1]
    return total


def _segments(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Segments of encoded vectors, written once and read in every round."""

    def encoded(batches):
        def segment(held):
            rows = pa.Table.from_batches(held).combine_chunks()
            values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
            values = np.clip(np.floor(values * scale), -_LIMIT, _LIMIT).astype(np.int64)
            blocks = [block for at in range(0, dimensions, _WIDEST) for block in encode_block(values[:, at : at + _WIDEST])]
            shapes = [values.shape for values, _ in blocks]
            ids = rows["vec_id"].combine_chunks()
            body = pack(shapes, *(part for values, codes in blocks for part in (values.reshape(-1), codes)))
            return pa.RecordBatch.from_arrays([pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([body])], ["ids", "body"])

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SEGMENT_ROWS:
                yield segment(held)
                held, n = [], 0
        if n:
            yield segment(held)

    return materialize(vectors.mapInArrow(encoded, "ids array<long>, body binary"), "vector-segments")


def _blocks(body: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    shapes, *parts = unpack(body)
    return [(values.reshape(shape), codes) for shape, values, codes in zip(shapes, parts[::2], parts[1::2])]


def _assigned(body: bytes, centroids: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """A segment's blocks, and the nearest centroid (of equals the first) and distance of each row."""
    blocks = _blocks(body)
    far = distances(blocks, centroids)
    nearest = far.argmin(axis=1)
    return blocks, nearest, far[np.arange(len(far)), nearest]


def _totals(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each cluster its rows, their summed distance, and their summed components, as exact integers."""
    clusters, dimensions = centroids.shape

    def summed(batches):
        for batch in batches:
            for body in batch["body"].to_pylist():
                blocks, nearest, distance = _assigned(body, centroids)
                columns = [np.bincount(nearest, minlength=clusters)[:, None], np.zeros((clusters, 1), np.int64)]
                np.add.at(columns[1][:, 0], nearest, distance)
                for values, codes in blocks:
                    held = np.bincount(nearest * len(values) + codes, minlength=clusters * len(values))
                    columns.append(held.reshape(clusters, -1) @ values)
                table = np.hstack(columns)
                places = np.indices(table.shape).reshape(2, -1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(table.reshape(-1))], ["cluster", "place", "total"])

    totals = np.zeros((clusters, dimensions + 2), object)
    sums = segments.select("body").mapInArrow(summed, "cluster int, place int, total long")
    for row in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.cluster, row.place] = int(row.total)
    return totals


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    Components become the integers ``floor(scale * x)``. Vectors that are null, have another number of
    components, or hold one that is null or not finite are left out; repeated rows and null ids count as
    they are. Components whose square would not fit are held at the largest that does. The first
    centroids are the vectors whose id has the smallest digest with the seed; if there
    are fewer vectors than clusters, there are as many clusters.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where((F.size(vector) == dimensions) & sound)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    segments = _segments(kept, dimensions, scale)
    centroids = np.clip(np.floor(np.array([row.vector for row in first]).reshape(-1, dimensions) * scale), -_LIMIT, _LIMIT).astype(np.int64)
    totals = np.zeros((0, dimensions + 2), object)
    for step in range(rounds + 1 if first else 0):
        totals = _totals(segments, centroids)
        if step < rounds:
            centroids = np.array([row[2:] // row[0] if row[0] else old for row, old in zip(totals, centroids)]).astype(np.int64)
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    inertias = [min(int(total), (1 << 63) - 1) for total in [*totals[:, 1], totals[:, 1].sum()]]

    def labelled(batches):
        for batch in batches:
            for ids, body in zip(batch["ids"], batch["body"].to_pylist()):
                _, nearest, distance = _assigned(body, centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(nearest, pa.int32()), pa.array(distance), pa.array(np.array(inertias)[nearest]),
                     pa.array(np.full(len(nearest), inertias[-1])), pa.array([digests[c] for c in nearest])],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
                )

    return segments.mapInArrow(labelled, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def cluster_stored_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all stored embeddings after ten rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
