"""Corpus operators against plain versions on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rarebalance.llm import bpe, exact, jaccard, licenses, lines, lm, packing, pii, quality, repeats
from rarebalance.llm.blocks import bucket_count

SCHEMA = "doc_id long, text string, source string, n_chars long, edits string, ids string"
FOLDER = os.environ["TOKENIZER_DIR"]
LONG = " ".join(f"word{i * 37 % 101} and{i % 13}" for i in range(900))
PASSAGE = "This made-up passage stands in several texts and is well over one hundred bytes long, so that its copies can be found again."
TEXTS = [
    (0, LONG), (1, LONG + " end"), (2, "Alpha beta\n\tgamma  delta"), (3, "Alphabeta gammadelta "), (4, None), (5, ""), (6, " \n "),
    (7, "One. " + PASSAGE + " Two."), (8, PASSAGE + PASSAGE), (9, "Grüße 漢字 \x1c 😀 it's 12,5!"), (10, "Licensed under the Apache License, Version 2.0. MIT License"),
    (11, "a b c"), (12, "A b C"), (13, "na " * 60), (14, "mail ann.lee@host.example or +1 (202) 555-0143, again ann.lee@host.example"),
    # A made-up card number, address and credential.
    (15, 'pay 4111 1111 1111 1111 from 10.20.30.40 token = "00aa11bb22cc33dd44ee"'),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "web", None, "x", "y") for i, t in TEXTS], SCHEMA).repartition(3)


def _texts():
    return {i: t or "" for i, t in TEXTS}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs):
    ranks = bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: bpe.encoder(ranks).encode_ordinary(t) for i, t in _texts().items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == _texts()


def test_packed_pieces_cover_each_document_once(docs):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in _texts().items()}
    found, filled = {i: {} for i in ids}, {}
    for r in packing.pack_corpus(docs).collect():
        piece = memoryview(bytes(r.tokens)).cast("I").tolist()
        found[r.doc_id].update(zip(range(r.start, r.start + r.length), piece))
        filled.setdefault((r.sequence_id, r.context), []).append((r.offset, r.length))
    assert {i: [x for _, x in sorted(f.items())] for i, f in found.items()} == ids
    for (_, context), pieces in filled.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == context <= 2048


def test_owners_of_equal_texts_survive_spilling():
    keys = [f"{i % 97:03d}{'x' * (i % 5)}".encode() for i in range(2000)]
    rows = [(k, (len(k), i, 1)) for i, k in enumerate(keys)]
    got = dict(exact.text_owners(iter(rows), limit=100))
    assert {k: o[2] for k, o in got.items()} == Counter(keys)
    assert all(o[1] == keys.index(k) for k, o in got.items())


def test_exact_copies(docs):
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.mark_exact_copies(docs).collect()}
    assert rows[2] == (2, 2, True) and rows[3] == (2, 2, False)
    assert rows[4] == (6, 3, False) and rows[6] == (6, 3, True)


def test_repeated_strings(docs):
    seen, want = set(), {}
    for i, text in sorted(_texts().items()):
        data = text.encode()
        marked = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                marked.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        want[i] = bytes(b for p, b in enumerate(data) if p not in marked)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and len(got[8]) < len(PASSAGE)


def test_comparing_strings_takes_little_memory():
    data = np.tile(np.random.default_rng(1).integers(256, size=500_000, dtype=np.uint8), 2)  # made-up bytes, then the same again
    positions = np.arange(len(data) - 99)
    tracemalloc.start()
    later = repeats.later_strings(data, positions, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (later == (positions >= 500_000)).all() and peak < 30 * len(data)


def test_buckets_follow_the_text(spark):
    texts = spark.range(100).selectExpr("id as doc_id", "repeat('ab', 500) as text")
    assert [bucket_count(texts, each, 8) for each in (1000, 5000, 10**9)] == [100, 20, 8]


@pytest.mark.parametrize("long_text", [False, True])
def test_trigram_scores(spark, docs, long_text):
    texts = _texts()
    if long_text:  # made-up words, more than are read in one go
        draw = random.Random(3)
        texts = {i: " ".join(f"w{draw.randrange(30)}" for _ in range(n)) for i, n in enumerate((1300, 512, 511, 0, 2, 1023, 1024))}
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*_words(t), " "] for i, t in texts.items()}
    taught = [t for i, t in tokens.items() if not lm.held_out(i, 10)]
    words, pairs = Counter(w for t in taught for w in t), Counter(p for t in taught for p in zip([" ", *t], t))
    triples = Counter(x for t in taught for x in zip([" ", *t], t, t[1:]))
    total = sum(words.values())
    p = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))
    after = lambda v, w: (pairs[v, w] + 5 * p(w)) / (words[v] + 5)
    for r in lm.score_texts(docs, strength=5.0).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(t), total)
        assert r.base_score == pytest.approx(sum(log10(p(w)) for w in t))
        later = sum(log10((triples[u, v, w] + 5 * after(v, w)) / (pairs[u, v] + 5)) for u, v, w in zip([" ", *t], t, t[1:]))
        assert r.score == pytest.approx(log10(after(" ", t[0])) + later)


def test_similar_texts_link(docs):
    got = {r.doc_id: r.component_id for r in jaccard.link_similar_texts(docs, width=4, percent=85).collect()}
    assert got == {**{i: i for i in got}, 1: 0, 12: 11}


def test_links_equal_those_of_all_pairs(spark):
    # Made-up texts of many lengths, each with edited copies around the limit and one exact copy.
    draw, texts = random.Random(5), []
    for n in (3, 4, 6, 9, 12, 16, 25, 40, 70, 140, 300, 600):
        first = [f"w{draw.randrange(5000)}" for _ in range(n)]
        texts.append(first)
        for rate in [0.0, *(draw.choice((0.01, 0.03, 0.05)) for _ in range(25))]:
            texts.append([f"x{draw.randrange(5000)}" if draw.random() < rate else w for w in first])
    sets = [{tuple(t[i : i + 4]) for i in range(max(1, len(t) - 3))} for t in texts]
    component = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)][::-1]  # the smallest of equal texts comes last
    found = jaccard.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), width=4, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_texts_just_below_the_limit_are_not_read_pair_by_pair(spark, monkeypatch):
    # Made-up texts that share about 70 % of their shingles with each other.
    draw, pairs = random.Random(9), []
    first = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join([*first, *(f"x{draw.randrange(10**6)}" for _ in range(7))])) for i in range(150)]
    write = jaccard.materialize

    def counted(df, name):
        table = write(df, name)
        if name == "close-pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "materialize", counted)
    found = jaccard.link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), width=4, percent=85)
    assert found.where("doc_id = component_id").count() == len(rows) and sum(pairs) < len(rows)


def test_holders_of_an_entry_are_compared_without_a_row_for_each_pair(spark):
    # Made-up entries of up to 90 holders: sketches of up to two bits, in components of three nodes.
    draw = random.Random(4)
    bits = {n: [1 << 63 if c == n % 8 else draw.choice((0, 0, 0, 1)) for c in range(8)] for n in range(90)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    sketches = spark.createDataFrame([(n, 10, *map(signed, b)) for n, b in bits.items()], f"doc_id long, n_shingles long, {' long, '.join(jaccard._SKETCH)} long")
    entries = {e: draw.sample(range(90), size) for e, size in enumerate([90, 40, 2, 2, 1, 7])}
    held = spark.createDataFrame([(e, n, n // 3, 1) for e, nodes in entries.items() for n in nodes], "entry long, node long, component long, band int")
    wanted = {(a, b) for nodes in entries.values() for a in nodes for b in nodes
              if a < b and a // 3 != b // 3 and 185 * sum((x ^ y).bit_count() for x, y in zip(bits[a], bits[b])) <= 15 * 20 * 2}
    for most in (4096, 8):
        found = jaccard._near_across(held, sketches.withColumn("n_shingles", 2 * sketches.n_shingles), 85, most)
        assert sorted((r.a, r.b) for r in found.collect()) == sorted(wanted)


def test_very_long_texts_are_indexed(spark):
    words = "concat_ws(' ', transform(sequence(1, 2000000 + id), x -> cast(x as string)))"
    index = jaccard._index(spark.range(2).selectExpr("id as doc_id", f"{words} as text"), width=4, percent=85)
    nodes, spare = index.selectExpr("count(distinct node)", "max(spare)").first()
    assert nodes == 2 and spare > 65_535


def test_license_places(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    hit = rows[10]
    assert (hit.n_words, hit.n_base, hit.first_word, hit.last_word, hit.base_labels, hit.score) == (10, 2, 3, 8, "apache,mit", 1.0)
    assert rows[4].n_words == 0 and rows[4].first_word is None and rows[4].labels == ""


def test_surrogates_keep_format_and_identity(docs):
    rows = {r.doc_id: r for r in pii.replace_entities(docs, b"key").collect()}
    mail = re.fullmatch(r"mail (\S+@\S+) or (\+1 \(\d{3}\) \d{3}-\d{4}), again (\S+)", rows[14].text)
    assert mail[1] == mail[3] != "ann.lee@host.example" and mail[2] != "+1 (202) 555-0143"
    assert re.fullmatch(r'pay \d{4} \d{4} \d{4} \d{4} from [\d.]+ token = "[0-9a-f]{20}"', rows[15].text) and "4111" not in rows[15].text[:9]
    assert rows[4].text is None and rows[0].text == LONG and rows[14].source == "web"


def test_surrogates_of_different_entities_differ(spark):
    entities = spark.createDataFrame([("male", f"name{i}") for i in range(400)], "kind string, entity string")
    rows = pii.assign_surrogates(entities, b"key").collect()
    assert len({r.surrogate for r in rows}) == len({r.entity for r in rows}) == 400


def test_phone_numbers_of_many_countries():
    # Made-up numbers, and digits that are none.
    for number in ("+44 20 7946 0958", "+33 1 23 45 67 89", "030 1234567", "+14155550143", "+44 (0)20 7946 0958", "01.23.45.67.89", "(030) 123 456 78", "0049 30 1234567", "+1 (202) 555-0143", "202-555-0143", "+34 912 345 678", "+4915112345678"):
        for text in (f"Call {number}.", f"{number} 10.20.30.40", f"({number})"):
            at = text.index(number)
            start, end, kind, entity = next(e for e in pii.find_entities(text) if e[2] == "phone")
            assert (start, end) in ((at, at + len(number)), (at - 1, at + len(number))), text
            new = pii.in_notation(kind, number, pii.draw(b"key", kind, entity, 0))
            assert new != number and re.sub("[0-9]", "d", new) == re.sub("[0-9]", "d", number)
            assert new.startswith(re.match(r"\+1 ?|\+\d\d|00\d\d|\(?0|", number)[0])
    assert pii.canonical("phone", "0044 20 7946 0958") == pii.canonical("phone", "+44 (0)20 7946 0958")
    for text in ("01.02.2023", "on 03-10-2024 12:30", "0.123456789", "00000000", "2024-01-02"):
        assert not pii.find_entities(text)


def test_names_without_a_title_go_too(spark):
    # Made-up people.
    text = "Mr. John Smith and Frau Weber met. John Smith left, then Smith called Weber; SMITH's Smithy stayed."
    new = pii.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first().text
    first, last, other = re.match(r"Mr. (\w+) (\w+) and Frau (\w+) met", new).groups()
    assert new == f"Mr. {first} {last} and Frau {other} met. {first} {last} left, then {last} called {other}; {last.upper()}'s Smithy stayed."
    assert not {first, last, other} & {"John", "Smith", "Weber"}


def _replaced(spark, text):
    return pii.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first().text


def test_one_person_has_one_surrogate(spark):
    # Made-up people.
    new = _replaced(spark, "Mr. John Smith met Mrs. Lee. Mr. Smith left. Dr. Jane Miller saw Prof. Brown and Frau Dr. Weber; Mrs. Miller waved.")
    first, last, lee, again, jane, miller, brown, weber, waved = re.fullmatch(
        r"Mr. (\w+) (\w+) met Mrs. (\w+). Mr. (\w+) left. Dr. (\w+) (\w+) saw Prof. (\w+) and Frau Dr. (\w+); Mrs. (\w+) waved.", new).groups()
    assert again == last and waved == miller and len({last, lee, miller, brown, weber}) == 5
    assert not {first, last, lee, jane, miller, brown, weber} & {"John", "Smith", "Lee", "Jane", "Miller", "Brown", "Weber"}


def test_names_keep_their_script_and_credentials_need_no_quotes(spark):
    # Made-up people and credentials.
    new = _replaced(spark, "Mr. Παπαδοπουλος and Mr. 王伟 use password: hunter2hunter2 and token = 'abc.def-12345'")
    greek, han, password, token = re.fullmatch(r"Mr. (\w+) and Mr. (\w+) use password: (\w+) and token = '(\S+)'", new).groups()
    assert re.fullmatch("[Α-Ωα-ω]+", greek) and re.fullmatch("[一-鿿]+", han)
    assert password != "hunter2hunter2" and re.fullmatch(r"[a-z]{6}\d[a-z]{6}\d", password) and token != "abc.def-12345"
    assert not pii.find_entities("password: see the administrator") and not pii.find_entities("secret: unquestionably")


def test_names_differ_across_genders(spark):
    rows = [(kind, f"{kind}{i}") for kind in pii.NAMES for i in range(300)]
    found = pii.assign_surrogates(spark.createDataFrame(rows, "kind string, entity string"), b"key").collect()
    assert len({r.surrogate for r in found}) == len(found) == 900


def test_every_entity_gets_a_surrogate(spark):
    # More made-up surnames than names of three syllables, and made-up credentials without letters or digits.
    rows = [("male", f"name{i}") for i in range(4500)] + [("secret", c * 12) for c in "_.-=٣"] + [("email", "_@_.example")]
    found = pii.assign_surrogates(spark.createDataFrame(rows, "kind string, entity string"), b"key").collect()
    assert {(r.kind, r.entity) for r in found} == set(rows)
    assert len({(r.kind, r.surrogate) for r in found} - set(rows)) == len(rows)


def test_surrogates_outgrow_a_format_that_is_used_up():
    for kind, entity in (("ssn", "123456789"), ("card", "4111111111111111"), ("phone", "12025550143"), ("email", "a@b.example"), ("secret", "0" * 12)):
        assert [len(pii.draw(b"key", kind, entity, n)) - len(entity) for n in (0, 5, 6, 9)] == [0, 0, 1, 4]
    assert pii.in_notation("ssn", "123-45-6789", "9876543210") == "987-65-43210"
    assert pii.draw(b"key", "ip", "10.0.0.1", 6).startswith("2001:db8:")


def test_common_lines_go_whatever_the_size_of_the_host(spark):
    # A made-up menu in 40 of 1,000 documents, one text in 21 documents, and one in 20 rows and a repeated row.
    story = "story {} has its own words here, ten at least of them"
    copied, rare = (f"The first line of a {x} text\nsomebody wrote this second one yesterday\nwhile nothing else happened anywhere" for x in ("popular", "rarer"))
    rare = rare.replace("somebody", "nobody").replace("nothing", "something")
    rows = [(i, ("Menu and search\n" if i < 40 else "") + story.format(i), "a") for i in range(1000)]
    rows += [(2000 + i, copied, "a") for i in range(21)] + [(3000 + i % 20, rare, "a") for i in range(21)]
    rows += [(None, "Lines without an id\n" + story.format(f"x{i}"), "b") for i in range(21)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = lines.apply_line_rules(df)
    found = verdicts.collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.common_lines} == {*range(40), *range(2000, 2021), None}
    assert {r.doc_id for r in found if not r.kept} == {*range(2000, 2021)}
    assert {r.n_words - r.n_words_left for r in found if r.doc_id is None} == {4}
    texts = {r.doc_id: r.text for r in lines.remove_common_lines(df.where("doc_id < 3000"), verdicts).collect()}
    assert texts[3] == story.format(3) and texts[500] == story.format(500) and 2000 not in texts


def test_stages_keep_rows_without_an_id_and_one_of_repeated_rows(spark, tmp_path):
    # Made-up texts, one with an address.
    rows = [(None, "No id, but mail ann.lee@host.example"), (None, "Another text without an id"), (1, "Said twice"), (1, "Said twice"), (2, "Said  twice"), (None, "Said twice"), (None, "Twice without an id"), (None, "Twice without an id")]
    df = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, df, str(tmp_path)).count() == len(rows)
    once = corpus_pipeline.drop_exact_copies(spark, df, "")
    found = sorted(re.sub(r"\s", "", r.text) for r in once.collect())
    assert found == sorted({re.sub(r"\s", "", t) for _, t in rows})
    assert corpus_pipeline.drop_near_copies(spark, once, "").count() == 4
    assert not corpus_pipeline.replace_personal_data(spark, once, "").where("text like '%ann.lee%'").count()


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scores = quality.score_quality(spark.read.parquet(f"{sf01}/documents.parquet"), labels)
    held = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    ranks = bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        bpe.encode(empty, ranks), packing.pack_corpus(empty), exact.mark_exact_copies(empty), repeats.remove_repeats(empty), lm.score_texts(empty),
        jaccard.link_similar_texts(empty), licenses.scan_licenses(empty), pii.replace_entities(empty, b"k"), lines.apply_line_rules(empty), quality.score_quality(empty, labels),
    ):
        assert result.count() == 0
