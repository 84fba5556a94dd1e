"""Log-probabilities of texts under a weighted backoff automaton learnt from the corpus.

The states of the automaton are pairs of words, single words, and the root. The arc of word ``w`` from
state ``u v`` weighs ``(c(u, v, w) + k p(w | v)) / (c(u, v) + k)``; where the corpus has no such triple,
the failure arc leads to state ``v`` at weight ``k / (c(u, v) + k)``. That state's arc weighs
``p(w | v) = (c(v, w) + k p(w)) / (c(v) + k)``, and its failure arc leads to the root at weight
``k / (c(v) + k)``, whose arc of ``w`` weighs ``p(w)``. A text is read once from left to right: each word
follows failure arcs until the state has an arc for it, and that arc leads to the next state.

No n-gram is pruned, so the automaton grows with the corpus, and no task ever holds it whole. Words are
numbered first, common ones low. Each pair of words belongs, with the words that follow it, to one
bucket, which adds up their counts over all blocks of documents. A block gets back the states
and arcs that its texts can reach, and walks through them (see :mod:`rarebalance.llm.blocks`).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import (
    blocks, bucket_ends, exchange, from_steps, pack, read_documents, shuffle_partitions, single_rows, steps, texts_of, unpack,
)
from rarebalance.workspace import materialize

#: The token after the last word of a text, which is also the state before its first word.
_END = b" "
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
#: Words that are walked in one go. Later ones of a longer text start in the state of the two words before.
_STRETCH = 512
_ROOT = 0


def tokens_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case, and the end."""
    return [*text.encode().lower().split(), _END]


def held_out(doc_id: int | None, folds: int) -> bool:
    """Whether a document takes no part in learning, by a checksum of its id."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds == 0


def _sums(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key the sum of the counts of all equal keys."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, counts).astype(np.int64)[which]


def numbered_words(texts: DataFrame, folds: int) -> DataFrame:
    """One row per block of documents, its tokens replaced by numbers that hold in the whole corpus.

    ``words`` are the distinct tokens of the learning documents that no other block counts, ``tokens`` all
    their tokens, and ``body`` packs ids, numbers of tokens, which documents teach, the tokens as places
    in the list of the block's words, the numbers of these words, and how often each was taught.
    """
    buckets = 2 * shuffle_partitions(texts.sparkSession)

    def ask(batch, _):
        slots: dict[bytes, int] = {}
        slot_of = slots.setdefault
        codes = [np.array([slot_of(w, len(slots)) for w in tokens_of(text)], np.uint32) for text in batch["text"].to_pylist()]
        sizes, codes = np.array([len(c) for c in codes], np.int64), np.concatenate(codes)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in slots], np.uint64)
        teaches = np.array([not held_out(i, folds) for i in batch["doc_id"].to_pylist()])
        taught = np.bincount(codes, np.repeat(teaches, sizes), len(hashes)).astype(np.uint32)
        common = np.argsort(-np.bincount(codes), kind="stable")
        rank, place = np.empty(len(hashes), np.uint32), np.empty(len(hashes), np.uint32)
        rank[common] = np.arange(len(hashes), dtype=np.uint32)
        order = np.argsort(hashes)
        place[order] = np.arange(len(hashes), dtype=np.uint32)
        ends = bucket_ends(hashes[order], buckets)
        parts = enumerate(zip(np.split(hashes[order], ends), np.split(taught[order], ends)))
        return pack(batch["doc_id"], sizes, teaches, rank[codes], place[common]), {b: pack(b, steps(h), t) for b, (h, t) in parts if len(h)}

    def answer(questions):
        parts = [unpack(body) for body in questions]
        keys, counts = np.concatenate([from_steps(p[1]) for p in parts]), np.concatenate([p[2] for p in parts])
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        taught = np.bincount(which, counts).astype(np.int64)
        number = np.empty(len(first), np.uint64)
        number[np.argsort(-taught, kind="stable")] = np.arange(len(first), dtype=np.uint64) * np.uint64(buckets) + np.uint64(parts[0][0])
        cuts = np.cumsum([len(p[1]) for p in parts])[:-1]
        known = np.count_nonzero(taught)
        return [pack(known if i == 0 else 0, *x) for i, x in enumerate(zip(np.split(number[which], cuts), np.split(taught[which], cuts)))]

    def merge(kept, answers):
        doc_ids, sizes, teaches, codes, place = unpack(kept)
        known, numbers, taught = zip(*(unpack(a) for a in answers))
        numbers, taught = np.concatenate(numbers)[place], np.concatenate(taught)[place]
        order = np.argsort(numbers)
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        body = pack(doc_ids, sizes, teaches, rank[codes], numbers[order], taught[order])
        return pa.table({"words": [sum(known)], "tokens": [int(sizes[teaches].sum())], "body": [body]})

    return exchange(texts, ask, answer, merge, "words long, tokens long, body binary", blocks)


@dataclass(frozen=True)
class _Windows:
    """Distinct pairs of words in a block, and distinct words after each pair, both in the order of their buckets.

    ``state_of`` and ``arc_of`` give the pair that ends at each token, and the pair with the token after it.
    After the end of a text comes another end, so that every pair has a next word and its count is their sum.
    """

    pairs: np.ndarray
    state_of: np.ndarray
    state_ends: np.ndarray
    arcs: np.ndarray
    arc_of: np.ndarray


def _windows(codes: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, buckets: int) -> _Windows:
    words, ends = np.uint64(len(numbers)), np.cumsum(sizes) - 1
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    before[ends - sizes + 1] = after[ends] = codes[-1]  # every text ends, and starts, in the end state
    pairs, state_of = np.unique(before * words + codes, return_inverse=True)
    mixed = (numbers[pairs // words] * _MIX[0]) ^ (numbers[pairs % words] + np.uint64(1)) * _MIX[1]
    bucket = ((mixed ^ (mixed >> np.uint64(29))) * _MIX[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), np.uint64)
    rank[order] = np.arange(len(order), dtype=np.uint64)
    state_of = rank[state_of]
    arcs, arc_of = np.unique(state_of * words + after, return_inverse=True)
    return _Windows(pairs[order], state_of, np.searchsorted(bucket[order], np.arange(buckets - 1, dtype=np.uint64), side="right"), arcs, arc_of)


@dataclass(frozen=True)
class _Automaton:
    """States 0 (the root), 1 and up (a block's words), then its pairs of words.

    ``keys`` are the sorted ``state * words + word`` of the arcs, ``weights`` and ``targets`` theirs, and
    ``failure_weights`` and ``failures`` (the state that a failure arc leads to) those of the states.
    """

    words: int
    keys: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failures: np.ndarray

    def read(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Let every reader take its next word: log-probabilities and the states reached."""
        states, total, waiting = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(waiting):
            wanted = states[waiting] * self.words + words[waiting]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[arc] == wanted
            total[waiting[found]] += self.weights[arc[found]]
            states[waiting[found]] = self.targets[arc[found]]
            waiting = waiting[~found]
            total[waiting] += self.failure_weights[states[waiting]]
            states[waiting] = self.failures[states[waiting]]
        return total, states

    def score(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of each text, all texts being read side by side."""
        pieces = -(-sizes // _STRETCH)
        text = np.repeat(np.arange(len(sizes)), pieces)
        skipped = _STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(sizes[text] - skipped, _STRETCH)
        order = np.argsort(-length, kind="stable")
        text, skipped, length = text[order], skipped[order], length[order]
        start = (np.cumsum(sizes) - sizes)[text] + skipped
        states, totals = np.full(len(text), 1 + int(codes[-1])), np.zeros(len(text))
        later = np.flatnonzero(skipped)
        states[later] = _ROOT
        for back in (2, 1):
            states[later] = self.read(states[later], codes[start[later] - back])[1]
        for step in range(length[0]):
            reading = np.searchsorted(-length, -step)  # the texts that go on
            weights, states = self.read(states[:reading], codes[start[:reading] + step])
            totals[:reading] += weights
        return np.bincount(text, totals, len(sizes))


def _automaton(windows: _Windows, pair_counts: np.ndarray, arc_counts: np.ndarray, taught: np.ndarray, unigram: np.ndarray, strength: float) -> _Automaton:
    """The states and arcs that a block can reach, from the counts of its words, pairs and triples."""
    words = len(taught)
    first, second = (windows.pairs // np.uint64(words)).astype(np.int64), (windows.pairs % np.uint64(words)).astype(np.int64)
    after_word = (pair_counts + strength * unigram[second]) / (taught[first] + strength)
    following = np.zeros(len(arc_counts), np.int64)  # the pair that an arc leads to
    following[windows.arc_of[:-1]] = windows.state_of[1:]
    state, word = (windows.arcs // np.uint64(words)).astype(np.int64), (windows.arcs % np.uint64(words)).astype(np.int64)
    end = second[windows.state_of[-1]]
    real = np.flatnonzero((arc_counts > 0) & (second[state] != end))  # nothing comes after the end
    state, word, following = state[real], word[real], following[real]
    after_pair = (arc_counts[real] + strength * after_word[following]) / (pair_counts[state] + strength)
    seen = np.flatnonzero(pair_counts)
    keys = np.concatenate([np.arange(words), (1 + first[seen]) * words + second[seen], (1 + words + state) * words + word])
    weights = np.log10(np.concatenate([unigram, after_word[seen], after_pair]))
    targets = np.concatenate([np.where(taught > 0, 1 + np.arange(words), _ROOT), 1 + words + seen, 1 + words + following])
    order = np.argsort(keys)
    counts = np.concatenate([[0], taught, pair_counts])
    failures = np.concatenate([np.full(1 + words, _ROOT), np.where(taught[second] > 0, 1 + second, _ROOT)])
    return _Automaton(words, keys[order], weights[order], targets[order], np.log10(strength / (counts + strength)), failures)


def score_texts(docs: DataFrame, folds: int = 10, strength: float = 100.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every row, learnt from those outside one fold of ``folds``.

    ``n_tokens`` counts the end, ``n_known`` the tokens that the learning documents hold,
    ``train_tokens`` theirs; ``base_score`` is the score without states, ``score`` the automaton's.
    ``strength`` is ``k``. A null or empty text is just an end. Rows without an id all fall into the same
    fold, by the checksum of an empty text. Repeated rows teach and are scored each time.
    """
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    coded = materialize(numbered_words(texts_of(docs, id_col, text_col), folds), "numbered-words")
    n_words, n_train = (n or 0 for n in coded.agg(F.sum("words"), F.sum("tokens")).first())

    def ask(row, _):
        body = row["body"][0].as_py()
        _, sizes, teaches, codes, numbers, _ = unpack(body)
        windows, words = _windows(codes, sizes, numbers, buckets), np.uint64(len(numbers))
        counts = np.bincount(windows.arc_of, np.repeat(teaches, sizes)).astype(np.uint32)
        state, word = (windows.arcs // words).astype(np.int64), numbers[windows.arcs % words]
        first, second = numbers[windows.pairs // words], numbers[windows.pairs % words]
        degrees = np.bincount(state).astype(np.uint32)
        arc_ends = np.searchsorted(state, windows.state_ends)
        by_state = (np.split(x, windows.state_ends) for x in (first, second, degrees))
        by_arc = (np.split(x, arc_ends) for x in (word, counts))
        return body, {b: pack(steps(u), *rest) for b, (u, *rest) in enumerate(zip(*by_state, *by_arc)) if len(u)}

    def answer(questions):
        parts = [unpack(body) for body in questions]
        first = np.concatenate([from_steps(p[0]) for p in parts])
        second, degrees, word, counts = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3, 4))
        order = np.lexsort((second, first))
        new = (np.diff(first[order], prepend=first[order[:1]]) != 0) | (np.diff(second[order], prepend=second[order[:1]]) != 0)
        state = np.empty(len(order), np.int64)
        state[order] = np.cumsum(new)
        totals = np.bincount(np.repeat(state, degrees), counts).astype(np.int64)[state]
        distinct, word = np.unique(word, return_inverse=True)
        arcs = _sums(np.repeat(state, degrees) * len(distinct) + word, counts)
        cuts = (np.cumsum([len(p[i]) for p in parts])[:-1] for i in (0, 3))
        return [pack(*both) for both in zip(*(np.split(x, at) for x, at in zip((totals, arcs), cuts)))]

    def merge(body, answers):
        doc_ids, sizes, teaches, codes, numbers, taught = unpack(body)
        pair_counts, arc_counts = (np.concatenate(c) for c in zip(*(unpack(a) for a in answers)))
        unigram = (taught + 0.1) / (n_train + 0.1 * (n_words + 1))
        automaton = _automaton(_windows(codes, sizes, numbers, buckets), pair_counts, arc_counts, taught, unigram, strength)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": doc_ids, "held_out": ~teaches, "n_tokens": sizes, "n_known": np.add.reduceat((taught > 0)[codes].astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), n_train, np.int64),
            "base_score": np.add.reduceat(np.log10(unigram)[codes], starts), "score": automaton.score(codes, sizes),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return exchange(coded.select("body"), ask, answer, merge, schema, single_rows)


def score_stored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all stored documents."""
    return score_texts(read_documents(spark, data_dir))
