"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut into pre-tokens, and each distinct one of the corpus is encoded once, in the bucket that
owns it (see :mod:`rarebalance.llm.blocks`). The ids travel back to the blocks that hold
the word and are laid out by position. Decoding looks ids up in the token-byte table, whose size is
that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import exchange, pack, read_documents, texts_of, unpack

#: Split pattern of the byte-level vocabularies: contractions, letters, digits, other marks, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MATCHES = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall


def read_ranks(path: str) -> bytes:
    """Content of a rank file (one base64 token and its id per line), read where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per Python process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the concatenated ranges ``[start, start + length)``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (array of int), one row per input row.

    Null and empty texts get no ids; repeated rows and null ids are kept as they are.
    """

    def ask(batch, buckets):
        slots: dict[str, int] = {}
        slot_of = slots.setdefault
        codes = [np.array([slot_of(w, len(slots)) for w in _MATCHES(text)], np.uint32) for text in batch["text"].to_pylist()]
        words = [w.encode() for w in slots]
        slots.clear()
        sizes = np.array([len(c) for c in codes], np.int64)
        codes = np.concatenate([*codes, np.zeros(0, np.uint32)])
        common = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")  # small codes for frequent words
        rank = np.empty(len(words), np.uint32)
        rank[common] = np.arange(len(words), dtype=np.uint32)
        owner = np.array([zlib.crc32(w) % buckets for w in words], np.int64)
        order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)  # neighbours share beginnings
        order = order[np.argsort(owner[order], kind="stable")]
        place = np.empty(len(words), np.uint32)
        place[order] = np.arange(len(words), dtype=np.uint32)
        asked = {}
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if words else []:
            own = [words[i] for i in part]
            asked[int(owner[part[0]])] = pack(np.array([len(w) for w in own], np.uint32), b"".join(own))
        return pack(batch["doc_id"], sizes, rank[codes], place[common]), asked

    def answer(questions):
        encode_word, known, replies = encoder(ranks).encode_ordinary, {}, []
        for body in questions:
            lengths, joined = unpack(body)
            ends = np.cumsum(lengths).tolist()
            ids = []
            for start, end in zip([0, *ends], ends):
                word = joined[start:end]
                if word not in known:
                    known[word] = encode_word(word.decode())
                ids.append(known[word])
            replies.append(pack(np.array([len(i) for i in ids], np.uint32), np.array([x for i in ids for x in i], np.uint32)))
        return replies

    def merge(kept, answers):
        doc_ids, sizes, codes, place = unpack(kept)
        parts = [unpack(a) for a in answers]
        lengths = np.concatenate([p[0] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
        ids = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.uint32)
        starts = np.cumsum(lengths) - lengths
        ends = np.cumsum(sizes)
        offsets = np.concatenate([[0], np.cumsum(lengths[place[codes]])])[np.concatenate([[0], ends])]
        values = np.empty(offsets[-1], np.int32)
        for k, (start, end) in enumerate(zip(ends - sizes, ends)):  # the indexes of a text take more room than its ids
            words = place[codes[start:end]]
            values[offsets[k] : offsets[k + 1]] = ids[gather(starts[words], lengths[words])]
        return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))})

    return exchange(texts_of(docs, id_col, text_col), ask, answer, merge, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded`` (binary) to rows of ``doc_id`` and ``ids``. Ids outside the vocabulary raise."""

    def join_bytes(batches):
        tokens = sorted((rank, token) for token, rank in encoder(ranks)._mergeable_ranks.items())
        lengths = np.zeros(tokens[-1][0] + 1, np.int64)
        lengths[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        starts, joined = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
        for batch in batches:
            ids, ends = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            decoded = [joined[gather(starts[x], lengths[x])].tobytes() for x in (ids[a:b] for a, b in zip(ends, ends[1:]))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join_bytes, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and return the length and digests of both."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return decode(encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
