"""Clustering, ranked search and piece encoding against plain versions on small made-up tables, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as protobuf

from rarebalance.llm import clusters, pieces, search

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
TEXTS = ["", " ", "a  b ", "▁a", "\x00 é🙂漢字", "ﬁne ① Ｗide　space", "Said  twice.\n\n", "one two " * 3000, "x" * 5000, "<s> <0x41>"]


def _models():
    """The stored model, and two that also normalise characters and spaces."""
    model = protobuf.ModelProto.FromString(pieces.read_model(MODEL))
    yield model.SerializeToString()
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model.normalizer_spec.precompiled_charsmap = protobuf.NormalizerSpec.FromString(rules).precompiled_charsmap
    yield model.SerializeToString()
    model.normalizer_spec.remove_extra_whitespaces = True
    yield model.SerializeToString()


def test_pieces_and_spans_equal_those_of_the_library():
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices("ab  \n\t▁éﬁ①ａ　가각한好\x00🙂é", k=draw.randrange(30))) for _ in range(500)]
    for content in _models():
        plain, model = sentencepiece.SentencePieceProcessor(model_proto=content), pieces.PieceModel.parse(content)
        for text in texts:
            ids, starts, ends = model.encode(text)
            assert ids.tolist() == plain.encode(text), text
            assert list(zip(starts.tolist(), ends.tolist())) == [(p.begin, p.end) for p in plain.encode(text, return_type="proto").pieces], text
            assert model.decode(ids) == plain.decode(ids.tolist()), text


def test_piece_rows(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate([*TEXTS, None])] + [(None, "no id", "x", "y")] * 2
    docs, content = spark.createDataFrame(rows, "doc_id long, text string, ids string, starts string").repartition(3), pieces.read_model(MODEL)
    found = pieces.decode_pieces(pieces.encode_pieces(docs, content), content).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((i, (t or "").replace(pieces.SPACE, " ")) for i, t, _, _ in rows)
    assert pieces.encode_pieces(docs.limit(0), content).count() == 0


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(1)
    vectors = np.repeat(draw.normal(size=(60, 6)).astype(np.float32), 5, axis=0)  # many ties and repeated rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0] * 5, "x"), (902, [1.0] * 5 + [None], "x"), (903, [float("nan")] * 6, "x"), (904, [float("inf")] * 6, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(4)
    whole = np.array([[floor(1024 * x) for x in v.tolist()] for v in vectors])
    centroids = whole[sorted(range(len(whole)), key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:4]]
    for step in range(6):
        far = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if step < 5:
            centroids = np.array([whole[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(4)])
    least = far.min(axis=1)
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {(i, int(c), int(least[i]), int(least[nearest == c].sum()), int(least.sum()), names[c]) for i, c in enumerate(nearest)}
    assert set(map(tuple, clusters.cluster_vectors(df, clusters=4, rounds=5, dimensions=6).collect())) == want


def test_few_or_huge_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    found = clusters.cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0]), (None, [-1e300, 0.0])], kind), dimensions=2).collect()
    assert {(r.vec_id, r.distance) for r in found} == {(1, 0), (None, 0)} and len({r.cluster for r in found}) == 2
    assert clusters.cluster_vectors(spark.createDataFrame([], kind)).count() == 0


def test_blocks_of_dimensions_lose_nothing():
    part = np.random.default_rng(2).integers(0, 9, (400, 8))
    part[:, :4] = part[:1, :4]
    blocks = list(clusters.encode_block(part))
    assert len(blocks) > 1 and (np.hstack([values[codes] for values, codes in blocks]) == part).all()


def test_ranks_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(search, "WINDOW", 16)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["Größe", "ÄB", "漢字"]
    text = lambda n: draw.choice((" ", "-", "_")).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(draw.randrange(60))) for i in range(400)] + [(500 + i, "W1 w2") for i in range(30)] + [(600, None), (601, "w3 " * 20000), (None, "w5 w6")]
    items = [(i, text(8)) for i in range(12)] + [(20, None), (21, "absent"), (22, "w1 W2 w2")]
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in docs}
    n_docs, n_terms = sum(bool(t) for t in terms.values()), sum(t.total() for t in terms.values())
    holders = Counter(w for t in terms.values() for w in t)
    want = set()
    for item, asked in items:
        scores = Counter()
        for word in re.findall(r"[\wÄ-ü]+", (asked or "").replace("_", " ")):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            weight = floor(1000 * log((2 * n_docs + 2) / (2 * holders[word] + 1)))
            for doc, t in terms.items():
                if t[word]:
                    scores[doc] += weight * (10**9 * t[word] // (1000 * t[word] + 8 * (25 + 75 * t.total() * n_docs // n_terms)))
        best = sorted((-s, doc is None, doc or 0, doc) for doc, s in scores.items() if s)[:10]
        want |= {(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(best, 1)}
    corpus = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert set(map(tuple, search.rank_documents(corpus, queries).collect())) == want
    monkeypatch.setattr(search, "QUERY_BYTES", 100)  # several passes
    assert set(map(tuple, search.rank_documents(corpus, queries).collect())) == want
    assert search.rank_documents(corpus.limit(0), queries).count() == search.rank_documents(corpus, queries.limit(0)).count() == 0
