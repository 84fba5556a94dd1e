"""Ranked lexical search of many queries over a corpus.

Documents are indexed in segments: for each query term the documents that hold it and how often. Each
segment then answers all queries. The short lists of a query are summed term by term into accumulators.
These then act as one more list with a known upper bound beside the long lists, which are read document
by document, a window of neighbours at a time: a window whose bounds cannot reach the tenth-best score
found so far is skipped in all of them. Each task passes on its best documents only.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebalance.llm.blocks import EXCHANGE_BYTES, blocks, pack, read_documents, texts_of, unpack
from rarebalance.workspace import materialize

#: Query text answered in one pass over the corpus; more queries take more passes.
QUERY_BYTES = 4 << 20
#: Documents of a window, and the share of a segment's documents up to which a list is short.
WINDOW, SHORT = 256, 1 / 32

#: Letters, digits and everything beyond ASCII belong to terms; A-Z count as lower case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Terms of a text in order."""
    return text.encode().translate(_TERM_BYTES).split()


def _index(texts: DataFrame, terms: list[bytes]) -> DataFrame:
    """Segments with the postings of the given terms, and what the corpus-wide counts need."""
    number = {term: i for i, term in enumerate(terms)}

    def indexed(batches):
        for _, batch in blocks(batches, EXCHANGE_BYTES):
            found, sizes = [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                sizes.append(len(words))
                found.append(np.array([number[w] for w in words if w in number], np.int64))
            docs = np.repeat(np.arange(len(found)), [len(f) for f in found])
            postings, counts = np.unique(np.concatenate(found) * len(found) + docs, return_counts=True)
            held, holders = np.unique(postings // len(found), return_counts=True)
            body = pack(
                np.array([-1 if i is None else i for i in batch["doc_id"].to_pylist()], np.int64), batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
                np.array(sizes, np.int64), held.astype(np.uint32), holders.astype(np.uint32), (postings % len(found)).astype(np.uint32), counts.astype(np.uint32),
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([sum(n > 0 for n in sizes)]), pa.array([sum(sizes)]), pa.array([held.tolist()], pa.list_(pa.int32())), pa.array([holders.tolist()], pa.list_(pa.int64())), pa.array([body])],
                ["documents", "words", "terms", "holders", "body"],
            )

    return materialize(texts.mapInArrow(indexed, "documents long, words long, terms array<int>, holders array<long>, body binary"), "search-index")


class _Segment:
    """Postings of a segment with their share of a score, and the best share in each window."""

    def __init__(self, body: bytes, weights: np.ndarray, documents: int, words: int) -> None:
        self.ids, self.no_id, sizes, held, holders, self.docs, counts = unpack(body)
        length = np.array([25 + 75 * n * documents // words for n in sizes.tolist()], np.int64)
        counts = counts.astype(np.int64)
        ends = np.cumsum(holders.astype(np.int64))
        self.spans = dict(zip(held.tolist(), zip((ends - holders).tolist(), ends.tolist())))
        self.shares = np.repeat(weights[held], holders) * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.docs]))
        self.starts = np.arange(0, len(sizes), WINDOW)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def windows(self, term: int) -> tuple[list[int], np.ndarray]:
        """Where each window's postings of a long list begin and end, and the largest share in each."""
        if term not in self.long:
            start, end = self.spans[term]
            cuts = np.append(start + np.searchsorted(self.docs[start:end], self.starts), end)
            best = np.zeros(len(self.starts), np.int64)
            filled = np.flatnonzero(np.diff(cuts))
            best[filled] = np.maximum.reduceat(self.shares[start:end], cuts[filled] - start)
            self.long[term] = cuts.tolist(), best
        return self.long[term]

    def search(self, query: list[tuple[int, int]], best: list[tuple], limit: int) -> list[tuple]:
        """Merge this segment's documents into the ``limit`` best ``(-score, no id, id)`` so far."""
        held = [(term, times) for term, times in query if term in self.spans]
        short = SHORT * len(self.ids)
        scores, lists = np.zeros(len(self.ids), np.int64), []
        for term, times in held:
            start, end = self.spans[term]
            if end - start <= short:
                scores[self.docs[start:end]] += times * self.shares[start:end]
            else:
                lists.append((times, *self.windows(term)))
        bounds = np.maximum.reduceat(scores, self.starts) + sum(times * top for times, _, top in lists)
        for window in np.flatnonzero(bounds > 0).tolist():
            least = -best[-1][0] if len(best) == limit else 1
            if bounds[window] < least:
                continue
            first = window * WINDOW
            here = scores[first : first + WINDOW]
            for times, cuts, _ in lists:
                start, end = cuts[window], cuts[window + 1]
                here[self.docs[start:end] - first] += times * self.shares[start:end]
            good = np.flatnonzero(here >= least)
            if len(good):
                rows = zip((-here[good]).tolist(), self.no_id[first + good].tolist(), self.ids[first + good].tolist())
                best = sorted([*best, *rows])[:limit]
        return best


def rank_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The best documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Rarer terms weigh more, and further occurrences in a document ever less, the more so the longer it
    is. Equal scores rank by id, null ids last. Null or empty texts match nothing. Rows of one query id
    with different texts are searched together as one text, in which repeated rows count once.
    """
    texts = texts_of(docs, id_col, text_col)
    asked = queries.select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    kind = queries.schema[query_id_col].dataType.simpleString()
    found = None
    for k in range(passes):
        ranked = _rank(texts, asked.where(part == k).collect(), limit, kind)
        found = found.union(ranked) if found else ranked
    return found


def _rank(texts: DataFrame, asked: list, limit: int, kind: str) -> DataFrame:
    """Rank all documents for the given queries, whose size is bounded."""
    queries: dict[object, Counter] = {}
    for item, text in asked:
        queries.setdefault(item, Counter()).update(terms_of(text))
    items = list(queries)
    terms = sorted(set().union(*queries.values()))
    segments = _index(texts, terms)
    documents, words = segments.agg(F.sum("documents"), F.sum("words")).first()
    holders = np.zeros(len(terms), np.int64)
    for row in segments.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders").alias("n")).collect():
        holders[row.terms] = row.n
    weights = np.array([math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    numbered = [[(number[term], times) for term, times in query.items()] for query in queries.values()]

    def searched(batches):
        best = [[] for _ in numbered]
        for batch in batches:
            for body in batch["body"].to_pylist():
                segment = _Segment(body, weights, documents, words)
                best = [segment.search(query, found, limit) for query, found in zip(numbered, best)]
        rows = [(i, None if no_id else doc, -score) for i, found in enumerate(best) for score, no_id, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    spark = texts.sparkSession
    names = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {kind}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    top = segments.where("words > 0").select("body").mapInArrow(searched, "item int, doc_id long, score long")
    return top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return rank_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
