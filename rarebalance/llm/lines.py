"""Quality rules with cross-document line frequencies.

Menus, banners and notices repeat over the pages of a host. Each line is normalised and hashed, and
the distinct documents of a host that hold it are counted. Lines above the limit, which is the same for
hosts of every size, are removed, and documents that are left with too little are rejected, as are those
that fail the rules on their own words. Copies of a text count as documents of their own, so exact
copies should be dropped first where a popular text is to stay.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import blocks, read_documents
from rarebalance.workspace import materialize

_SPACES = re.compile(r"[\x20\x09-\x0D]")
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Tasks that may share the rows of one common line.
_SALTS = 16
#: Odd multipliers for hashes of five-word windows.
_MIX = np.array([3, 5, 7, 11, 13], np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def line_hash(line: bytes) -> int:
    """Hash of a line without regard to ASCII case and spacing."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) - (1 << 63)


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Per text the words that lie in a five-word window found twice or more in it."""
    sizes = np.array([len(words) for words in texts], np.int64)
    if sizes.sum() < 5:
        return np.zeros(len(texts), np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, int(sizes.sum())).view(np.uint64)
    hashes ^= hashes >> np.uint64(29)
    n = len(hashes) - 4
    windows = sum(hashes[i : i + n] * _MIX[i] for i in range(5)) + owner[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    inside = np.flatnonzero(owner[:n] == owner[4:])
    _, which, counts = np.unique(windows[inside], return_inverse=True, return_counts=True)
    starts = inside[counts[which] > 1]
    marked = np.zeros(len(hashes), bool)
    for i in range(5):
        marked[starts + i] = True
    return np.bincount(owner[marked], minlength=len(texts))


def measure_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Word and line measures of every row, with the hash and word count of each line that has words."""

    def measured(batches):
        for _, batch in blocks(batches):
            rows, texts = [], []
            for text in batch["text"].to_pylist():
                data = text.encode()
                lines = [(line, len(line.split())) for line in data.split(b"\n")]
                lines = [(line, n) for line, n in lines if n]
                texts.append(data.split())
                rows.append((
                    len(texts[-1]), len(text) - len(_SPACES.findall(text)), len(_SYMBOLS.findall(text)),
                    len(lines) - len({line for line, _ in lines}),
                    [line_hash(line) for line, _ in lines], [n for _, n in lines],
                ))
            words, chars, symbols, repeats, hashes, sizes = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["host"], *(pa.array(x, pa.int64()) for x in (words, chars, symbols, repeats, repeated_words(texts))),
                pa.array(hashes, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32())),
            ], ["doc_id", "host", *_MEASURES, "line_hashes", "line_words"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(measured, f"doc_id long, host string, {', '.join(m + ' long' for m in _MEASURES)}, line_hashes array<long>, line_words array<int>")


def apply_line_rules(
    docs: DataFrame, max_documents: int = 20, min_words: int = 10, min_left: float = 0.2,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
) -> DataFrame:
    """Measures and verdict of every row, with the hashes of its lines to remove (``common_lines``).

    A line is common when it stands in over ``max_documents`` distinct documents of its host. A row
    fails the base rules with fewer than ``min_words`` words or over a fifth of them repeated, and is
    depleted when fewer than ``min_words`` words or ``min_left`` of its words are left. Null texts count
    as empty, null hosts as one host; rows with the same id are one document, those without an id one
    each, and all are kept.
    """
    measured = measure_lines(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id())
    measured = materialize(measured, "line-measures")
    lone = F.when(F.col("doc_id").isNull(), F.col("row")).alias("lone")
    common = (
        measured.select("host", "doc_id", lone, F.explode("line_hashes").alias("line"))
        .distinct().groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") > max_documents)
        # A line may stand in most rows of a large host: several tasks share its rows.
        .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    )
    lines = measured.select("row", "host", F.pmod(F.xxhash64("row"), F.lit(_SALTS)).cast("int").alias("salt"), F.explode(F.arrays_zip("line_hashes", "line_words")).alias("x"))
    removed = (
        lines.select("row", "host", "salt", F.col("x.line_hashes").alias("line"), F.col("x.line_words").alias("words"))
        .join(common, ["host", "line", "salt"]).groupBy("row").agg(F.sum("words").alias("removed"), F.collect_set("line").alias("common_lines"))
    )
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.join(removed, "row", "left")
        .select(
            "doc_id", *_MEASURES, failed.alias("base_failed"), left.alias("n_words_left"),
            F.coalesce("common_lines", F.array().cast("array<long>")).alias("common_lines"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_words) & (F.col("n_words_left") >= min_left * F.col("n_words")))
    )


def remove_common_lines(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of the kept rows without their common lines. Ids must be unique."""

    def cleaned(batches):
        for batch in batches:
            texts = []
            for text, common in zip(batch["text"].to_pylist(), map(set, batch["common_lines"].to_pylist())):
                texts.append("\n".join(line for line in text.split("\n") if line_hash(line.encode()) not in common) if common else text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(verdicts.where("kept").select("doc_id", "common_lines"), "doc_id").mapInArrow(cleaned, "doc_id long, text string")


def judge_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdicts of all stored documents, with sources as hosts."""
    return apply_line_rules(read_documents(spark, data_dir)).drop("common_lines")
