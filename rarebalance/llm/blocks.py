"""Blocks of documents, and the two-way exchange between blocks and the buckets that own their keys.

Corpus-wide facts about small keys (the token ids of a word, the count of an n-gram) are needed at
every place where the key occurs. Joining one row per occurrence would move the corpus several
times over, so documents are handled in blocks: a block asks each bucket once about the distinct keys
it holds there, the bucket merges the questions of all blocks and answers each, and the block puts
the answers back in the order of its texts. A very frequent key costs one entry per block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one block holds at most, unless a single text is longer.
BLOCK_BYTES = 8 << 20
#: The same for blocks that look up keys: larger ones ask less often for the same key.
EXCHANGE_BYTES = 16 << 20

_MESSAGES = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("asks", pa.bool_()), ("body", pa.binary())])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle; set it in proportion to the input, as for any Spark job."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(texts: DataFrame, each: int, least: int) -> int:
    """Buckets for keys of ``texts``: one for every ``each`` bytes of text, so that a bucket does not grow with the corpus."""
    return max(least, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // each)


def blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Number the blocks of a task. A recomputed task numbers the same rows alike."""
    first, k = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        sizes = np.cumsum(np.diff(_offsets(batch.column("text"))))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield first + k, batch.slice(start, end - start)
            start, k = end, k + 1


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Number the rows of a task, each being a block already."""
    first, k = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for i in range(batch.num_rows):
            yield first + k + i, batch.slice(i, 1)
        k += batch.num_rows


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, kind)


def pack(*parts) -> bytes:
    """Serialise arrays and other objects; bytes of equal weight lie together, which compresses well."""
    flat = [
        (p.dtype.str, np.ascontiguousarray(p.view(np.uint8).reshape(len(p), -1).T).tobytes()) if isinstance(p, np.ndarray) and len(p) else p
        for p in parts
    ]
    raw = pickle.dumps(flat, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpack(body: bytes) -> list:
    """The parts given to :func:`pack`."""
    flat = pickle.loads(pa.Codec("zstd").decompress(body[8:], int.from_bytes(body[:8], "little"), asbytes=True))
    return [
        np.ascontiguousarray(np.frombuffer(p[1], np.uint8).reshape(np.dtype(p[0]).itemsize, -1).T).reshape(-1).view(p[0])
        if isinstance(p, tuple) else p
        for p in flat
    ]


def bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket but the last ends among sorted 64-bit keys."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets - 1), side="right")


def steps(keys: np.ndarray) -> np.ndarray:
    """Differences of sorted keys, which pack well; :func:`from_steps` undoes it."""
    return np.diff(keys, prepend=np.uint64(0))


def from_steps(differences: np.ndarray) -> np.ndarray:
    return np.cumsum(differences, dtype=np.uint64)


def exchange(
    docs: DataFrame,
    ask: Callable[[pa.RecordBatch, int], tuple[bytes, dict[int, bytes]]],
    answer: Callable[[list[bytes]], list[bytes]],
    merge: Callable[[bytes, list[bytes]], pa.Table],
    schema: str,
    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, pa.RecordBatch]]] = lambda batches: blocks(batches, EXCHANGE_BYTES),
) -> DataFrame:
    """Let blocks of ``docs`` (with a column ``text``) look up their keys in buckets.

    ``ask(block, buckets)`` returns what the block keeps and its question to each bucket;
    ``answer(questions)`` gets one bucket's questions and returns the answers in the same order;
    ``merge(kept, answers)`` gets a block's answers in the order of the buckets it asked.
    ``cut`` numbers the blocks of a task.
    """
    # Several buckets to a partition keep a bucket small enough to be held by one task.
    count = 2 * shuffle_partitions(docs.sparkSession)

    def questions(batches):
        for block, batch in cut(batches):
            kept, asked = ask(batch, count)
            rows = [(block, block % count, False, kept), *((block, b, True, body) for b, body in sorted(asked.items()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _MESSAGES.types)], schema=_MESSAGES)

    def answers(messages: pa.Table) -> pa.Table:
        asked = messages.filter(messages["asks"])
        replies = answer(asked["body"].to_pylist()) if asked.num_rows else []
        asked = asked.set_column(3, "body", pa.array(replies, pa.binary()))
        return pa.concat_tables([messages.filter(pa.compute.invert(messages["asks"])).cast(_MESSAGES), asked.cast(_MESSAGES)])

    def merged(messages: pa.Table) -> pa.Table:
        rows = sorted(zip(messages["asks"].to_pylist(), messages["bucket"].to_pylist(), messages["body"].to_pylist()), key=lambda r: r[:2])
        return merge(rows[0][2], [body for _, _, body in rows[1:]])

    kind = "block long, bucket int, asks boolean, body binary"
    return (
        docs.mapInArrow(questions, kind)
        .groupBy("bucket").applyInArrow(answers, kind)
        .groupBy("block").applyInArrow(merged, schema)
    )


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the id and text columns, named ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
