"""Exact similarity join of documents on their word shingles, by partitioning the shingle universe.

Two sets with a given Jaccard similarity differ in few shingles. Hashing the universe into more segments
than that leaves some segment in which both hold the same subset, so documents are indexed by the
subsets of their segments. Schemes are made per band of set sizes. Short texts would get segments of
a shingle or none; for them fewer segments are used, and subsets with one shingle deleted are
indexed too, which finds segments that differ by one. The cheaper of the two allocations is taken.

Each scheme has some segments to spare. A document may leave out that many subsets, because any partner
shares one more than that: first those that are nearly empty, then those that most documents share.
Candidates are then verified on their full shingle sets, first against one hub of each index entry,
and between the components that remain apart. Pairs whose parity sketches differ in more bits than similar
sets have differences are passed over, so a family of texts just below the limit is not read pair by pair.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebalance.llm.blocks import blocks, bucket_count, bucket_ends, from_steps, pack, read_documents, shuffle_partitions, steps, texts_of, unpack
from rarebalance.llm.links import connected_components
from rarebalance.workspace import materialize

#: Text bytes of a block of the index, which holds some 200 index entries for each thousand, and for each of its buckets.
_INDEXED_BYTES, _BUCKET_BYTES = 4 << 20, 1 << 20
#: Columns of 64 bits in a sketch.
_SKETCH = [f"sketch_{i}" for i in range(8)]
#: Bits of an index entry that count. Entries that meet by chance only cost a comparison.
_ENTRY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Weight of an index entry, in rows, if it is empty, and if it lets a pair with twice the allowed differences through.
_IDLE_COST, _MISS_COST = 1000, 10
#: Holders of an index entry that are compared in one place, and pairs of them at once.
_PART_HOLDERS, _PAIRS_AT_ONCE = 4096, 1 << 19
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[1]
    return (x ^ (x >> np.uint64(29))) * _MIX[2]


class _WordHashes(dict):
    """Hashes of words, each made when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        return self.setdefault(word, xxhash.xxh3_64_intdigest(word))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words.

    A-Z count as lower case; a shorter text is one shingle, one without words has none.
    """
    known = _WordHashes()
    sets = []
    for text in texts:
        words = text.encode().lower().split()
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = max(1, len(words) - width + 1) if words else 0
        mixed = np.full(n, len(words) if len(words) < width else width, np.uint64)
        for i in range(min(width, len(words))):
            mixed = _scramble(mixed * _MIX[0] + hashes[i : i + n])
        sets.append(np.unique(mixed))
    return sets


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether the set holds an odd number; one difference changes one bit."""
    odd = np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@lru_cache(maxsize=None)
def bands(percent: int) -> list[int]:
    """Largest set size of each band; partners lie in the same band or in the next."""
    tops = [0]
    while tops[-1] < 1 << 40:
        tops.append((tops[-1] + 1) * 100 // percent)
    return tops


@lru_cache(maxsize=None)
def allocation(band: int, percent: int) -> tuple[int, int, bool]:
    """Segments, spare segments, and whether one-deletion subsets are indexed, for a band's pairs.

    Segments are spared until empty ones can be left out, and until pairs with twice the differences of
    similar ones rarely share enough subsets to be verified.
    """
    low, high = bands(percent)[band - 1] + 1, bands(percent)[band]
    differ = (100 - percent) * (high + high * 100 // percent) // (100 + percent)

    def tail(mean: float, spare: int) -> float:
        return 0.5 * math.erfc((spare + 0.5 - mean) / math.sqrt(2 * mean + 1e-9))

    segments = differ // 2 + 1
    each = 2 * differ / segments
    near_miss = 1 - math.exp(-segments * math.exp(-each) * (1 + each))
    idle = segments * math.exp(-low / segments)
    best = ((segments + high) * (1 + _IDLE_COST * idle + _MISS_COST * near_miss), segments, 0, True)
    for spare in range(0, 3 * differ + 3, max(1, differ // 20)):
        segments = differ + 1 + spare
        idle = tail(segments * math.exp(-low / segments), spare)
        near_miss = 1 - tail(segments * (1 - math.exp(-2 * differ / segments)), differ)
        best = min(best, (segments * (1 + _IDLE_COST * idle + _MISS_COST * near_miss), segments, spare, False))
    return best[1:]


def signatures(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, int]:
    """Index entries of a set under a band's scheme, and how many more of them may be left out."""
    segments, spare, deletions = allocation(band, percent)
    segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    values = _scramble(shingles + _MIX[3])
    sums, sizes, which = np.add.reduceat(values, starts), np.diff(starts, append=len(shingles)), segment[starts]
    idle = segments - len(starts)
    if not deletions and idle <= spare:
        spare -= idle
    else:
        empty = np.setdiff1d(np.arange(segments), which)
        parts, places = [sums, np.zeros(len(empty), np.uint64)], [which, empty]
        if deletions:
            parts.append(np.repeat(sums, sizes) - values)
            places.append(segment)
        sums, which, spare = np.concatenate(parts), np.concatenate(places), 0
    entries = _scramble(sums + which.astype(np.uint64) * _MIX[0] + np.full(1, band, np.uint64) * _MIX[4])
    return entries & _ENTRY_BITS, spare


def _index(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Index entries held by two documents or more: ``entry``, ``node``, ``band``, ``spare``, ``holders``."""
    buckets = bucket_count(texts, _BUCKET_BYTES, 2 * shuffle_partitions(texts.sparkSession))
    tops = bands(percent)

    def entries(batches):
        for _, batch in blocks(batches, _INDEXED_BYTES):
            columns, seen = [], set()
            batch = batch.sort_by("doc_id")  # of equal sets, the smallest id is indexed
            for node, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"].to_pylist(), width)):
                if node is None or not len(shingles) or (key := xxhash.xxh3_128_digest(shingles.tobytes())) in seen:
                    continue
                seen.add(key)
                own = int(np.searchsorted(tops, len(shingles)))
                for band in (own, own - 1) if own > 1 and len(shingles) <= tops[own - 1] * 100 // percent else (own,):
                    found, spare = signatures(shingles, band, percent)
                    columns.append((found, node, band, spare))
            if not columns:
                continue
            sizes = [len(c[0]) for c in columns]
            keys = np.concatenate([c[0] for c in columns])
            order = np.argsort(keys)
            keys = keys[order]
            node, band, spare = (np.repeat(np.array([c[i] for c in columns], t), sizes)[order] for i, t in ((1, np.int64), (2, np.int16), (3, np.int32)))
            ends = bucket_ends(keys, buckets)
            rows = [(b, pack(steps(k), *rest)) for b, (k, *rest) in enumerate(zip(*(np.split(x, ends) for x in (keys, node, band, spare)))) if len(k)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "body"])

    def shared(table: pa.Table) -> pa.Table:
        parts = [unpack(body) for body in table["body"].to_pylist()]
        keys = np.concatenate([from_steps(p[0]) for p in parts])
        order = np.argsort(keys, kind="stable")
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        order = order[counts[which[order]] > 1]
        node, band, spare = (np.concatenate([p[i] for p in parts])[order] for i in (1, 2, 3))
        return pa.table({
            "entry": keys[order].view(np.int64), "node": node, "band": band.astype(np.int32), "spare": spare.astype(np.int32),
            "holders": counts[which[order]].astype(np.int64),
        })

    return texts.mapInArrow(entries, "bucket long, body binary").groupBy("bucket").applyInArrow(
        shared, "entry long, node long, band int, spare int, holders long"
    )


def _sharing(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """The pairs that share as many entries of a band as similar sets must: more than either could spare."""
    held = index.groupBy("node", "band").agg(F.collect_list("entry").alias("entries"), F.min("spare").alias("spare"))
    left, right = (held.select(F.col("node").alias(x), "band", F.col("entries").alias(f"of_{x}"), F.col("spare").alias(f"spare_{x}")) for x in "ab")
    enough = F.size(F.array_intersect("of_a", "of_b")) > F.greatest("spare_a", "spare_b")
    return pairs.join(left, ["a", "band"]).join(right, ["b", "band"]).where(enough).select("a", "b").distinct()


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches differ in no more bits than similar sets of their sizes may have differences."""
    left, right = (sketches.select(F.col("doc_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n_shingles", *_SKETCH)]) for x in "ab")
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _SKETCH)
    few = (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    return pairs.join(left, "a").join(right, "b").where(few).select("a", "b", "band").distinct()


def _near_across(held: DataFrame, sketches: DataFrame, percent: int, most: int = _PART_HOLDERS) -> DataFrame:
    """The pairs ``a``, ``b`` that :func:`_near` would keep among all that share an entry but no component.

    The holders of an entry are compared where they lie, so pairs that differ too much never become rows. An
    entry with more than ``most`` holders is dealt into parts, and every two parts meet in a place of their own.
    """
    mixed = held.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")).where("least < most")
    n_parts = F.ceil(F.col("n") / most).cast("int")
    met = held.join(mixed.select("entry", n_parts.alias("parts")), "entry").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("entry", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "component", "band")
    met = met.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles", *_SKETCH), "node")
    place = ["entry", "low", "high"]

    def compared(batches):
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                table = {c: batch[c].to_numpy() for c in batch.schema.names}
                rest = {c: np.concatenate([rest[c], x]) for c, x in table.items()} if rest else table
            if not rest or not (n := len(rest["node"])):
                continue
            new = np.flatnonzero(np.any([np.diff(rest[c]) != 0 for c in place], axis=0)) + 1
            ready = n if batch is None else new[-1] if len(new) else 0  # the last place may go on in the next batch
            rows, rest = {c: x[:ready] for c, x in rest.items()}, {c: x[ready:] for c, x in rest.items()}
            ends = np.append(new[new < ready], ready)
            later = ends[np.searchsorted(ends, np.arange(ready), side="right")] - np.arange(ready) - 1
            turn = np.cumsum(later) // _PAIRS_AT_ONCE
            for some in np.split(np.arange(ready), np.flatnonzero(np.diff(turn)) + 1):
                a = np.repeat(some, later[some])
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[some]) - later[some], later[some])
                on = (rows["component"][a] != rows["component"][b]) & ((rows["part"][a] != rows["part"][b]) | (rows["low"][a] == rows["high"][a]))
                a, b = a[on], b[on]
                spare = (100 - percent) * (rows["n_shingles"][a] + rows["n_shingles"][b]) // (100 + percent)
                for c in _SKETCH:
                    spare = spare - np.bitwise_count((rows[c][a] ^ rows[c][b]).view(np.uint64))
                    a, b, spare = a[spare >= 0], b[spare >= 0], spare[spare >= 0]
                if len(a):
                    x, y = rows["node"][a], rows["node"][b]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.minimum(x, y), np.maximum(x, y), rows["band"][a])], ["a", "b", "band"])

    return met.repartition(*place).sortWithinPartitions(*place).mapInArrow(compared, "a long, b long, band int").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def link_similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Documents link when their shingle sets reach ``percent`` of Jaccard similarity, and a component is
    named by its smallest id. Texts without words, null ones too, link with nothing.
    """
    texts = texts_of(docs, id_col, text_col)

    def described(batches):
        for batch in batches:
            sets = shingle_sets(batch["text"].to_pylist(), width)
            sketches = np.array([parity_sketch(s) for s in sets], np.int64).reshape(-1, len(_SKETCH))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 *(pa.array(np.ascontiguousarray(bits)) for bits in sketches.T)],
                ["doc_id", "n_shingles", "digest", *_SKETCH],
            )

    def listed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shingle_sets(batch["text"].to_pylist(), width), pa.list_(pa.uint64())).view(pa.list_(pa.int64()))], ["node", "shingles"])

    members = materialize(texts.mapInArrow(described, ", ".join(["doc_id long, n_shingles long, digest binary", *(f"{c} long" for c in _SKETCH)])), "shingle-digests")
    first = members.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))

    # Copies follow their first document. Without its most common entries, as many as it can spare, a
    # document still meets each partner at the rarest entry they share, as all rank entries alike.
    index = _index(texts, width, percent).join(first.select("node"), "node", "left_semi")
    commonest = Window.partitionBy("node", "band").orderBy(F.desc("holders"), "entry")
    index = index.select("entry", "node", "band", "spare", (F.row_number().over(commonest) > F.col("spare")).alias("meets"))
    index = materialize(index, "shingle-index")
    nodes = index.select(F.col("node").alias("doc_id")).distinct()

    def similar(pairs: DataFrame) -> DataFrame:
        """The similar ones among pairs that share enough entries; only the texts of these are read again."""
        pairs = materialize(pairs, "close-pairs")
        close = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "close-documents")
        sets = materialize(texts.join(close, "doc_id").mapInArrow(listed, "node long, shingles array<long>"), "shingle-sets")
        return materialize(_similar(pairs, sets, percent), "similar-pairs")

    links, parts = None, nodes.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    for all_pairs in (False, True):
        held = index.where("meets").join(parts, "node")
        if all_pairs:  # most entries lie within one component by now
            pairs = _near_across(held, members, percent)
        else:
            # A few hubs for each document, however many entries it shares with its copies.
            by = F.xxhash64("node")
            hubs = held.groupBy("entry").agg(F.min("node").alias("x"), F.min_by("node", by).alias("y"))
            chosen = F.array_distinct(F.array(*(of(c) for c in "xy" for of in (F.min, F.max))))
            pairs = held.join(hubs, "entry").groupBy("node", "band").agg(chosen.alias("hubs")).select("node", "band", F.explode("hubs").alias("hub")).where("node <> hub")
            pairs = _near(pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"), "band").distinct(), members, percent)
        found = similar(_sharing(pairs, index))
        links = links.union(found) if links else found
        components = connected_components(links)
        parts = materialize(nodes.select(F.col("doc_id").alias("node")).join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "components")
    component = F.coalesce("component", "node", "doc_id").alias("component_id")
    return members.join(first, "digest", "left").join(parts, "node", "left").select("doc_id", "n_shingles", component)


def link_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of stored documents that share 85 % of their four-word shingles."""
    return link_similar_texts(read_documents(spark, data_dir), width=4, percent=85)
