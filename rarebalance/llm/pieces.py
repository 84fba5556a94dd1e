"""SentencePiece encoding that keeps the way back to the original bytes.

A text is normalised by the longest rule of the model's compiled character map that fits at each place,
and every normalised character remembers where its source begins. Pieces never reach past the start of
the next word, so each distinct word is merged once per task and its pieces are laid out along the text;
their ends, looked up in the alignment, are byte spans of the original. No row needs another one: the
job is a single pass without a shuffle.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protobuf

from rarebalance.llm.blocks import blocks, read_documents, texts_of
from rarebalance.llm.bpe import gather

#: How a space is written in pieces.
SPACE = "▁"
#: Piece types of the model format: made by merging, user-defined, single byte.
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
#: Words whose pieces a task remembers before it starts anew.
_REMEMBERED = 1 << 18
#: Text bytes whose pieces and spans a task holds at once; they take some twenty times as much.
_ENCODED_BYTES = 1 << 20


@dataclass
class PieceModel:
    """What encoding and decoding need of a model file."""

    pieces: list[str]
    byte_ids: list[int]
    rules: dict[str, str]
    dummy_prefix: bool
    single_spaces: bool
    words: str
    merger: SentencePieceProcessor
    known: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Read a BPE model with byte fallback; other kinds raise."""
        model = protobuf.ModelProto.FromString(content)
        trainer, normalizer = model.trainer_spec, model.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or any(p.type == _USER_DEFINED for p in model.pieces):
            raise ValueError("only BPE models with byte fallback, leading spaces and no user-defined symbols are supported")
        rules = dict(SentencePieceNormalizer(model_proto=content).decompile()) if normalizer.precompiled_charsmap else {}
        dummy_prefix, single_spaces = normalizer.add_dummy_prefix, normalizer.remove_extra_whitespaces
        model.normalizer_spec.Clear()  # the merger gets normalised words and leaves them as they are
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        within = any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces if p.type == _NORMAL)
        return cls(
            pieces=[p.piece for p in model.pieces],
            byte_ids=[i for i, p in enumerate(model.pieces) if p.type == _BYTE],
            rules=rules,
            dummy_prefix=dummy_prefix,
            single_spaces=single_spaces,
            words=r"(?s).+" if within else f"{SPACE}*[^{SPACE}]+|{SPACE}+",
            merger=SentencePieceProcessor(model_proto=model.SerializeToString()),
        )

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end, the byte where its source begins."""
        begins = _byte_offsets(text)
        if self.rules:
            longest, (alone, first, second) = self._rule_starts
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            parts, origins, at = [], [], 0
            for start in np.flatnonzero(alone[points] | (first[points] & np.append(second[points[1:]], False)[: len(points)])).tolist():
                if start < at:
                    continue
                rule = next((text[start : start + n] for n in range(longest, 0, -1) if text[start : start + n] in self.rules), None)
                if rule is not None:
                    parts += [text[at:start], self.rules[rule]]
                    origins += [begins[at:start], np.repeat(begins[start], len(self.rules[rule]))]
                    at = start + len(rule)
            text = "".join([*parts, text[at:]])
            begins = np.concatenate([*origins, begins[at:]])
        if self.single_spaces:
            runs = [found.span() for found in re.finditer(" +", text)]
            kept = np.ones(len(begins), bool)
            for start, end in runs:
                kept[start + (0 < start and end < len(text)) : end] = False
            if runs and runs[-1][1] == len(text):  # a text ends before its last spaces
                begins[-1] = begins[runs[-1][0]]
            text, begins = re.sub(" +", " ", text).strip(" "), begins[kept]
        if text and self.dummy_prefix:
            text, begins = " " + text, np.concatenate([begins[:1], begins])
        return text.replace(" ", SPACE), begins

    @cached_property
    def _rule_starts(self) -> tuple[int, np.ndarray]:
        """Length of the longest rule, and which characters are a rule alone, begin a longer one, or come second in it."""
        marks = np.zeros((3, 0x110000), bool)
        for rule in self.rules:
            if len(rule) == 1:
                marks[0, ord(rule)] = True
            else:
                marks[1, ord(rule[0])] = marks[2, ord(rule[1])] = True
        return max(map(len, self.rules)), marks

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids, and where each piece's source begins and ends in the text's UTF-8 bytes."""
        normal, begins = self.normalize(text)
        words = re.findall(self.words, normal)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = list({word for word in words if word not in self.known})
        self.known.update(zip(new, self.merger.encode(new, num_threads=1)))
        ids = np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32)
        width, follows = self._widths
        goes_on = np.append(follows[ids[1:]], False)[: len(ids)]  # the last byte stands for its character
        ends = np.cumsum(np.where(width[ids] < 0, ~goes_on, width[ids]))
        return ids, begins[np.concatenate([[0], ends])[:-1].astype(np.int64)], begins[ends]

    @cached_property
    def _widths(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each piece, -1 for a byte, and whether it is a byte within a character."""
        width, follows = np.array([len(p) for p in self.pieces]), np.zeros(len(self.pieces), bool)
        width[self.byte_ids] = -1
        follows[self.byte_ids[0x80:0xC0]] = True
        return width, follows

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that :meth:`encode` returned; only the space put before it is dropped."""
        joined, starts, lengths = self._bytes
        text = joined[gather(starts[ids], lengths[ids])].tobytes().decode()
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the ids add to a decoded text: all of it joined, and where each id's part starts and how long it is."""
        values = {i: bytes([value]) for value, i in enumerate(self.byte_ids)}
        parts = [values.get(i, piece.replace(SPACE, " ").encode()) for i, piece in enumerate(self.pieces)]
        lengths = np.array([len(part) for part in parts])
        return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(lengths) - lengths, lengths


def _byte_offsets(text: str) -> np.ndarray:
    """Where each character begins in UTF-8, and where the last one ends."""
    if text.isascii():
        return np.arange(len(text) + 1)
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def read_model(path: str) -> bytes:
    """Content of a model file, read where the job is planned. It is of fixed size, and tasks receive it whole."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    """The model of a file's content, built once per Python process."""
    return PieceModel.parse(content)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, and the byte spans ``starts`` to ``ends`` of each piece, one row per input row.

    Null and empty texts get no pieces; repeated rows and null ids are kept as they are. Of a
    character written as several byte pieces, the last has its span and the others are empty.
    """

    def encoded(batches):
        encode = piece_model(model).encode
        for _, batch in blocks(batches, _ENCODED_BYTES):
            found = [encode(text) for text in batch["text"].to_pylist()]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*column, np.zeros(0, kind)]).astype(kind)))
                for column, kind in zip(zip(*found), (np.int32, np.int32, np.int32))
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "ids", "starts", "ends"])

    return texts_of(docs, id_col, text_col).mapInArrow(encoded, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded`` to rows of ``doc_id`` and ``ids``."""

    def joined(batches):
        decode = piece_model(model).decode
        for batch in batches:
            ids, ends = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
            texts = pa.array([decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(joined, "doc_id long, ids array<int>, decoded string")


def encode_stored_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all stored documents into pieces, decode them again, and return the length and digests of both."""
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(read_documents(spark, data_dir), model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
