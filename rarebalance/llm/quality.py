"""Text quality scores learnt from trusted positives and unlabelled text.

A logistic model over surface features minimises the unbiased positive-unlabelled risk: unlabelled
text counts as negative, less what its share of positives contributes. That share, the class prior, is
estimated from the judged rows. The estimated risk of the negatives may not fall below zero; a step
that would get there is shortened. Every pass over the features is a distributed sum, so the
driver sees one gradient and one curvature matrix whatever the size of the corpus.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import read_documents, texts_of
from rarebalance.workspace import materialize

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def surface_features(text: str) -> list[float]:
    """Length, character classes and repetition of a text; shares also enter by their square root."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n_words, size = max(1, len(words)), max(1, len(data))
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    shares = [
        counts[_SYMBOLS].sum() / n_words, counts[33] / n_words, counts[124] / n_words,
        counts[65:91].sum() / letters, counts[48:58].sum() / size, (counts[44] + counts[46]) / n_words,
        sum(map(eq, words, words[1:])) / n_words, sum(map(eq, words, words[2:])) / n_words,
        1 - len(set(words)) / n_words, counts[10] / n_words, counts[128:].sum() / size,
    ]
    return [np.log1p(len(words)), min(size / n_words, 40.0) / 10, *shares, *np.sqrt(shares)]


N_FEATURES = len(surface_features(""))


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``x`` (array of float) of every row; a null text counts as empty."""

    def measured(batches):
        for batch in batches:
            x = np.array([surface_features(t) for t in batch["text"].to_pylist()], np.float32).reshape(-1, N_FEATURES)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], ["doc_id", "x"])

    return texts_of(docs, id_col, text_col).mapInArrow(measured, "doc_id long, x array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES).astype(np.float64)


def _sums(rows: DataFrame, of) -> np.ndarray:
    """Add up the vectors that ``of(x, positive)`` returns for the batches of all tasks."""

    def partial(batches):
        total = sum(of(_matrix(b["x"]), b["positive"].to_numpy(zero_copy_only=False)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "value"])

    found = rows.select("x", "positive").mapInArrow(partial, "i int, value double").groupBy("i").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in found.orderBy("i").collect()])


def fit_positive_unlabelled(rows: DataFrame, prior: float, ridge: float = 1e-4, steps: int = 25) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Means, scales and weights (the last is the intercept) of the least non-negative risk.

    ``rows`` has ``x`` and ``positive``; every row belongs to the unlabelled text, those with
    ``positive`` to the trusted positives as well. Returns None without any positive.
    """
    moments = _sums(rows, lambda x, p: np.concatenate([[len(x), p.sum()], x.sum(0), (x * x).sum(0)]))
    if not len(moments) or not moments[1]:
        return None
    n, n_positive = moments[:2]
    mean = moments[2 : 2 + N_FEATURES] / n
    scale = np.sqrt(np.maximum(moments[2 + N_FEATURES :] / n - mean**2, 0)) + 1e-6

    def risk_terms(weights):
        def of(x, p):
            z = np.hstack([np.clip((x - mean) / scale, -10, 10), np.ones((len(x), 1))])
            g = z @ weights
            s, loss = 1 / (1 + np.exp(-g)), np.logaddexp(0, g)  # loss of calling the row negative
            return np.concatenate([[loss.sum(), loss[p].sum()], z[p].sum(0), s @ z, ((z * (s * (1 - s))[:, None]).T @ z).ravel()])
        return of

    d = N_FEATURES + 1
    weights = accepted = np.zeros(d)
    for _ in range(steps):
        terms = _sums(rows, risk_terms(weights))
        if terms[0] / n - prior * terms[1] / n_positive < 0:
            weights = (weights + accepted) / 2
            continue
        accepted = weights
        gradient = terms[2 + d : 2 + 2 * d] / n - prior * terms[2 : 2 + d] / n_positive + ridge * weights
        step = np.linalg.solve(terms[2 + 2 * d :].reshape(d, d) / n + max(ridge, 1e-6) * np.eye(d), gradient)
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return mean, scale, accepted


def score_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3, prior: float | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` of every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, or null). One fold of ``folds``, by a
    checksum of the id, is held out of the fit. ``prior`` defaults to the share of good rows among the
    judged ones. Without a trusted positive every row scores 0.5.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0
    measured = materialize(features(docs, id_col, text_col), "quality-features").withColumn("held_out", held_out)
    judged = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.min("quality") == 1).alias("good"))
    rows = measured.where("not held_out").join(judged, "doc_id", "left").select("x", "good")
    if prior is None:
        prior = rows.where("good is not null").agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.5
    model = fit_positive_unlabelled(materialize(rows.select("x", F.coalesce("good", F.lit(False)).alias("positive")), "quality-examples"), prior)

    def scored(batches):
        for batch in batches:
            if model:
                mean, scale, weights = model
                g = np.clip((_matrix(batch["x"]) - mean) / scale, -10, 10) @ weights[:-1] + weights[-1]
                score = 1 / (1 + np.exp(-g))
            else:
                score = np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score)], ["doc_id", "held_out", "score"])

    return measured.select("doc_id", "held_out", "x").mapInArrow(scored, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def score_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all stored documents, learnt from the stored judgements."""
    return score_quality(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
