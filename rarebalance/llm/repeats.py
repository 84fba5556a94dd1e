"""Removal of long byte strings that occur earlier in the corpus.

Every string of the given length is represented by its anchor, the short gram in it with the smallest
hash, so equal strings have equal anchors wherever they stand. First the anchors that occur more than
once are found; then only the strings around these are compared, in the bucket of their anchor.
Whatever repeats within a block of documents is settled there, so a passage that stands in a third of
the corpus reaches its bucket once per block. Lastly each document drops the bytes its repeats cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import blocks, bucket_count, bucket_ends, from_steps, pack, read_documents, shuffle_partitions, steps, texts_of, unpack
from rarebalance.llm.bpe import gather
from rarebalance.workspace import materialize

#: Bytes of an anchor.
GRAM = 20
_CHUNK = 1 << 19
#: Pairs of strings whose bytes are compared at once.
_VERIFIED = 1 << 15
#: Text bytes whose strings are compared at once; each takes some forty bytes of memory.
_COMPARED_BYTES = 2 << 20
#: Text bytes for each bucket of anchors, and for each bucket of strings.
_ANCHOR_BUCKET, _STRING_BUCKET = 4 << 20, 1 << 19
#: Strings whose hashes are put in order at once.
_SORTED = 1 << 18
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MESSAGE = "bucket long, settled boolean, body binary"
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the bytes ``[i, i + length)`` for each ``i``, put together from powers of two."""
    power, size, at, result = _BYTES[data], 1, 0, None
    n = len(data) - length + 1
    while True:
        if length & size:
            part = power[at : at + n]
            result = part.copy() if result is None else (result ^ (result >> np.uint64(31))) * _MIX + part
            at += size
        if size * 2 > length:
            return (result ^ (result >> np.uint64(29))) * _MIX
        power = (power[:-size] ^ (power[:-size] >> np.uint64(30))) * _MIX + power[size:]
        size *= 2


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the anchor of each string of ``length`` bytes; the first of equals counts."""
    positions, hashes = [], []
    for start in range(0, len(data) - length + 1, _CHUNK):
        grams = gram_hashes(data[start : start + _CHUNK + length - 1], GRAM)
        least = (grams & ~np.uint64(0xFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        width, size = length - GRAM + 1, 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[: size - width], least[width - size :])
        at = (least & np.uint64(0xFFFFF)).astype(np.int64)
        positions.append(at + start)
        hashes.append(grams[at])
    return (np.concatenate(positions), np.concatenate(hashes)) if positions else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary()))], ["bucket", "settled", "body"])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first row of each distinct key, and whether other rows have it as well."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts > 1


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the positions (``anchors``) of its anchors that occur more than once."""
    buckets = bucket_count(texts, _ANCHOR_BUCKET, 2 * shuffle_partitions(texts.sparkSession))

    def listed(batches):
        for block, batch in blocks(batches):
            ids, places, keys = [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                at, found = anchors(np.frombuffer(text.encode(), np.uint8), length)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                places.append(at[new])
                keys.append(found[new])
                ids.append(np.full(len(new), doc if doc is not None else -1, np.int64))
            ids, places, keys = map(np.concatenate, (ids, places, keys))
            first, many = _repeated(keys)
            settled = np.ones(len(keys), bool)
            settled[first] = False
            rows = [(block % buckets, True, pack(ids[settled], places[settled]))]
            parts = zip(*(np.split(x, bucket_ends(keys[first], buckets)) for x in (keys[first], ids[first], places[first], many)))
            rows += [(b, False, pack(steps(k), *rest)) for b, (k, *rest) in enumerate(parts) if len(k)]
            yield _messages(rows)

    def matched(table: pa.Table) -> pa.Table:
        ids, places, asked = [], [], []
        for settled, body in zip(table["settled"].to_pylist(), table["body"].to_pylist()):
            parts = unpack(body)
            if settled:
                ids.append(parts[0])
                places.append(parts[1])
            else:
                asked.append(parts)
        if asked:
            keys = np.concatenate([from_steps(p[0]) for p in asked])
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            again = (counts[which] > 1) | np.concatenate([p[3] for p in asked])
            ids.append(np.concatenate([p[1] for p in asked])[again])
            places.append(np.concatenate([p[2] for p in asked])[again])
        return pa.table({"doc_id": np.concatenate(ids), "anchor": np.concatenate(places)})

    found = texts.mapInArrow(listed, _MESSAGE).groupBy("bucket").applyInArrow(matched, "doc_id long, anchor long")
    return found.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))


def later_strings(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes equal one before them; they start at the given places of ``data``."""
    hashes = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(hashes), _CHUNK):
        hashes[start : start + _CHUNK] = gram_hashes(data[start : start + _CHUNK + length - 1], length)
    keys = hashes[positions]
    del hashes
    later = np.zeros(len(positions), bool)
    slices = len(positions) // _SORTED + 1
    ends = [((1 << 64) * i // slices) - 1 for i in range(1, slices + 1)]
    for low, high in zip([0, *(end + 1 for end in ends)], ends):  # equal hashes lie in the same slice
        own = np.flatnonzero((keys >= np.uint64(low)) & (keys <= np.uint64(high)))
        hashed = keys[own]
        order = np.argsort(hashed, kind="stable")
        hashed = hashed[order]
        again = np.flatnonzero(hashed[1:] == hashed[:-1])
        if len(again):
            order = own[order]
            strings = np.lib.stride_tricks.sliding_window_view(data, length)
            for part in np.array_split(again, len(again) // _VERIFIED + 1):  # equal hashes may come from different bytes
                same = (strings[positions[order[part]]] == strings[positions[order[part + 1]]]).all(axis=1)
                later[order[part[same] + 1]] = True
    return later


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans covered by strings that start one after another."""
    if not len(ids):
        return ids, starts, starts
    breaks = np.flatnonzero((np.diff(ids) != 0) | (np.diff(starts) != 1))
    first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(ids) - 1]])
    return ids[first], starts[first], starts[last] + length


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte spans whose strings all occur earlier; spans may overlap."""
    buckets = bucket_count(texts, _STRING_BUCKET, 16 * shuffle_partitions(texts.sparkSession))

    def compared(batches):
        for block, batch in blocks(batches, _COMPARED_BYTES):
            batch = batch.sort_by("doc_id")
            ids, begins, owners, places, datas, size = [], [], [], [], [], 0
            for doc, text, marked in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["anchors"].to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                at, found = anchors(data, length)
                chosen = np.flatnonzero(np.isin(at, marked))
                if len(chosen):
                    ids.append(doc)
                    begins.append(size)
                    owners.append(found[chosen])
                    places.append(chosen + size)
                    datas.append(data)
                    size += len(data)
            if not ids:
                continue
            ids, begins, data = np.array(ids, np.int64), np.array(begins), np.concatenate(datas)
            places = np.concatenate(places)
            owners = np.concatenate(owners)

            def located(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """Document of each place, and the place's distance from its start."""
                which = np.searchsorted(begins, at, side="right") - 1
                return ids[which], at - begins[which]

            later = later_strings(data, places, length)
            rows = [(block % buckets, True, pack(*_runs(*located(places[later]), length)))]
            owners, places = owners[~later], places[~later]
            # Strings of two documents never start side by side, since each lies within its own.
            cut = np.flatnonzero((np.diff(places) != 1) | (owners[1:] != owners[:-1])) + 1
            first, counts = np.concatenate([[0], cut]), np.diff(np.concatenate([[0], cut, [len(places)]]))
            docs, starts = located(places[first])
            to = ((owners[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            for bucket in np.unique(to):
                own = np.flatnonzero(to == bucket)
                doc, start, place, n = docs[own], starts[own], places[first[own]], counts[own]
                joined = data[gather(place, n + length - 1)].tobytes()
                rows.append((int(bucket), False, pack(doc, start, n, joined)))
            yield _messages(rows)

    def matched(table: pa.Table) -> pa.Table:
        parts = [(settled, unpack(body)) for settled, body in zip(table["settled"].to_pylist(), table["body"].to_pylist())]
        spans, asked = [p for settled, p in parts if settled], [p for settled, p in parts if not settled]
        if asked:
            doc, start, n = (np.concatenate([p[i] for p in asked]) for i in range(3))
            data = np.frombuffer(b"".join(p[3] for p in asked), np.uint8)
            sizes = n + length - 1
            place = np.cumsum(sizes) - sizes
            order = np.lexsort((start, doc))
            doc, start, n, place = doc[order], start[order], n[order], place[order]
            later = np.flatnonzero(later_strings(data, gather(place, n), length))
            ends = np.cumsum(n)
            run = np.searchsorted(ends, later, side="right")
            spans.append(_runs(doc[run], start[run] + later - (ends - n)[run], length))
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*spans)], schema=_SPANS)

    near = texts.join(repeated_anchors(texts, length), "doc_id")
    return near.mapInArrow(compared, _MESSAGE).groupBy("bucket").applyInArrow(matched, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary, the bytes left), ``n_removed`` and ``n_spans`` of every row.

    A byte goes when a string of ``length`` bytes over it also starts earlier, in a document with a
    smaller id or in the same one. Null and short texts keep all. Ids should be unique; rows that
    share one are not compared with each other at equal positions.
    """
    texts = texts_of(docs, id_col, text_col)
    spans = materialize(repeated_spans(texts, length), "repeated-spans")
    edits = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches):
        for _, batch in blocks(batches):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data = text.encode()
                kept, at, end, n = [], 0, -1, 0
                for span in spans or ():
                    if span["start"] > end:
                        kept.append(data[max(at, 0) : span["start"]])
                        n += 1
                    at = end = max(end, span["end"])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), kept, len(data) - len(kept), n))
            sizes, kept, removed, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    return texts.join(edits, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long")


def remove_stored_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeats of 100 bytes leaves of all stored documents."""
    return remove_repeats(read_documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
