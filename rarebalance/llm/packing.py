"""Packing of tokenised documents into training sequences of several context sizes.

Whole long windows are cut from long documents first. What is left of each document is routed to the
smallest context size that holds it, the largest sizes are packed first, and the gap of each
window is filled with pieces that belong to shorter ones; a piece is cut only when none fits whole.
The sequences are then dealt to step groups of nearly equal token counts. All of this happens in
blocks of some megabytes of text, so nothing is shuffled and no task grows with the corpus.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import blocks, read_documents, texts_of
from rarebalance.llm.bpe import encoder, read_ranks

_SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long, context long, step_group long"


def plan_windows(lengths: list[int], contexts: tuple[int, ...]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as ``(context, [(document, start, length), ...])``; every window is exactly full.

    ``contexts`` are ascending powers of two. Only the last few windows, for which fewer tokens
    are left than the shortest context holds, are smaller powers of two.
    """
    longest = contexts[-1]
    windows, shelf, filled, left = [], [[] for _ in range(longest)], 0, 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - longest + 1, longest):
            windows.append((longest, [(doc, start, longest)]))
        if rest := n % longest:
            shelf[rest].append((doc, n - rest))
            filled |= 1 << rest  # bit n: there is a piece of n tokens
            left += rest

    def take(size: int, most: int) -> tuple[int, int, int]:
        nonlocal filled, left
        doc, start = shelf[size].pop()
        if not shelf[size]:
            filled ^= 1 << size
        used = min(size, most)
        if size > used:
            shelf[size - used].append((doc, start + used))
            filled |= 1 << (size - used)
        left -= used
        return doc, start, used

    while left:
        size = filled.bit_length() - 1
        context = min(next(c for c in contexts if c >= size), 1 << (left.bit_length() - 1))
        pieces, gap = [], context
        while gap:
            fitting = filled & ((2 << gap) - 1)
            size = fitting.bit_length() - 1 if fitting else (filled & -filled).bit_length() - 1
            pieces.append(take(size, gap))
            gap -= pieces[-1][2]
        windows.append((context, pieces))
    return windows


def step_groups(contexts: list[int], step_tokens: int) -> list[int]:
    """A group for each window, so that groups hold about ``step_tokens`` and differ by a window at most."""
    loads = [(0, g) for g in range(max(1, round(sum(contexts) / step_tokens)))]
    groups = [0] * len(contexts)
    for i in sorted(range(len(contexts)), key=lambda i: -contexts[i]):
        load, group = loads[0]
        groups[i] = group
        heapq.heapreplace(loads, (load + contexts[i], group))
    return groups


def pack_documents(
    docs: DataFrame, ranks: bytes, end_id: int, contexts: tuple[int, ...] = (256, 512, 1024, 2048),
    step_tokens: int = 1 << 19, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    ``tokens`` holds the piece's ids as unsigned little-endian 32-bit numbers. Each document ends with
    ``end_id``, so null and empty texts are packed as that single id. Repeated rows are packed each.
    """

    def packed(batches):
        encode = encoder(ranks).encode_ordinary
        for block, batch in blocks(batches):
            ids = [np.array([*encode(text), end_id], "<u4") for text in batch["text"].to_pylist()]
            windows = plan_windows([len(x) for x in ids], contexts)
            groups = step_groups([context for context, _ in windows], step_tokens)
            doc_ids, rows = batch["doc_id"].to_pylist(), []
            # Partition, block within it and window share the bits of one number.
            first = ((block >> 32) << 15 | (block & 0x7FFF)) << 24
            for k, (context, pieces) in enumerate(windows):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((doc_ids[doc], start, length, ids[doc][start : start + length].tobytes(), len(ids[doc]), first + k, offset, context, first + groups[k]))
                    offset += length
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                [field.split()[0] for field in _SCHEMA.split(", ")],
            )

    return texts_of(docs, id_col, text_col).mapInArrow(packed, _SCHEMA)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the English byte-level vocabulary; id 1 ends a document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), end_id=1)


def pack_stored_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with a checksum of their ids, in sequences of 2048 tokens at most."""
    return pack_corpus(read_documents(spark, data_dir), tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )
