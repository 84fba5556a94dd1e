"""Exact removal of repeated texts with compressed radix tries.

Texts are compared without white space. Equal texts of a block are merged before the shuffle, so a
text that fills a third of the corpus arrives once per block. The rest is dealt by byte length and
content hash; each partition inserts the full byte strings into a Patricia trie whose terminal nodes
hold the row that stays. When a trie outgrows its memory, its largest subtree moves to a file of the
task and is finished afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import blocks, read_documents, texts_of

#: White space that does not count: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
#: Key bytes that a trie holds in memory before it spills a subtree.
TRIE_BYTES = 64 << 20

#: Owner of a text: code points of the longest original, its smallest id, and rows with that text.
Owner = tuple[int, int | None, int]


def merge_owners(a: Owner, b: Owner) -> Owner:
    """The longer original stays, then the smaller id (a null id last); row counts add up."""
    best = min(a, b, key=lambda o: (-o[0], o[1] is None, o[1] or 0))
    return best[0], best[1], a[2] + b[2]


class _Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes, owner: Owner | None):
        self.label, self.children, self.owner = label, {}, owner

    def items(self, path: bytes = b"") -> Iterator[tuple[bytes, Owner]]:
        stack = [(path, self)]
        while stack:
            path, node = stack.pop()
            path += node.label
            if node.owner:
                yield path, node.owner
            stack += [(path, child) for child in node.children.values()]

    def size(self) -> int:
        total, stack = 0, [self]
        while stack:
            node = stack.pop()
            total += len(node.label)
            stack += node.children.values()
        return total


def _common(key: bytes, at: int, label: bytes) -> int:
    """Leading bytes of ``label`` that ``key`` has at ``at``, found by halving."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _insert(root: _Node, key: bytes, owner: Owner) -> int:
    """Add a key; returns the bytes by which the trie grew."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children[key[at]] = _Node(key[at:], owner)
            return len(key) - at
        shared = _common(key, at, child.label)
        if shared < len(child.label):
            upper = _Node(child.label[:shared], None)
            child.label = child.label[shared:]
            upper.children[child.label[0]] = child
            node.children[key[at]] = child = upper
        node, at = child, at + shared
    node.owner = merge_owners(node.owner, owner) if node.owner else owner
    return 0


def text_owners(rows: Iterable[tuple[bytes, Owner]], limit: int = TRIE_BYTES) -> Iterator[tuple[bytes, Owner]]:
    """Each distinct key once, with its merged owner, in memory of about ``limit`` bytes."""
    root, held, spilled = _Node(b"", None), 0, []
    for key, owner in rows:
        for prefix, file in spilled:
            if key.startswith(prefix):
                pickle.dump((key[len(prefix):], owner), file)
                break
        else:
            held += _insert(root, key, owner)
        while held > limit and root.children:
            first = max(root.children, key=lambda c: root.children[c].size())
            child = root.children.pop(first)
            held -= child.size()
            prefix, child.label = child.label, b""
            file = tempfile.TemporaryFile()
            for item in child.items():
                pickle.dump(item, file)
            spilled.append((prefix, file))
    yield from root.items()
    del root
    for prefix, file in spilled:
        with file:
            file.seek(0)
            for key, owner in text_owners(_load(file), limit):
                yield prefix + key, owner


def _load(file) -> Iterator[tuple[bytes, Owner]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the row that stays for its text: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Null texts equal empty ones. Repeated ids with equal texts are each marked kept if their id stays.
    """
    texts = texts_of(docs, id_col, text_col)

    def merged(batches):
        for _, batch in blocks(batches):
            rows = ((text.encode().translate(None, SPACES), (len(text), doc, 1)) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
            yield _batch([(len(key), xxhash.xxh3_64_intdigest(key) >> 1, key, *owner) for key, owner in text_owners(rows)], _TEXTS)

    def owned(batches):
        rows = ((key, owner) for batch in batches for key, *owner in zip(*(batch[c].to_pylist() for c in ("key", "chars", "keep_id", "rows"))))
        out = []
        for key, (_, keep, size) in text_owners((key, tuple(owner)) for key, owner in rows):
            out.append((hashlib.sha256(key).digest(), keep, size))
            if len(out) == 10_000:
                yield _batch(out, _OWNERS)
                out = []
        if out:
            yield _batch(out, _OWNERS)

    def digested(batches):
        for batch in batches:
            digests = [hashlib.sha256(text.encode().translate(None, SPACES)).digest() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.binary())], ["doc_id", "digest"])

    owners = (
        texts.mapInArrow(merged, "size long, hash long, key binary, chars long, keep_id long, rows long")
        .repartition("size", "hash").mapInArrow(owned, "digest binary, keep_id long, group_size long")
    )
    return texts.mapInArrow(digested, "doc_id long, digest binary").join(owners, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


_TEXTS = pa.schema([("size", pa.int64()), ("hash", pa.int64()), ("key", pa.binary()), ("chars", pa.int64()), ("keep_id", pa.int64()), ("rows", pa.int64())])
_OWNERS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def mark_stored_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the stored documents stays for each text."""
    return mark_exact_copies(read_documents(spark, data_dir))
