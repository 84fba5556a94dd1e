"""Surrogates for personal data and credentials.

Detected entities get replacements that look alike: digits stay digits, separators stay, addresses stay
valid, check digits keep their validity, and names keep gender and script. Names are detected after a
title, and then replaced wherever the document has them or a part of them. A replacement is drawn with a
secret key from the entity's canonical form, so every mention of an entity gets the same one in its own
notation. Over the distinct entities of the corpus, draws that meet another replacement or a real
entity are repeated, so different entities stay different and no replacement names a real one. Later
draws come from ever larger ranges, so every entity gets a replacement, however many there are.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from bisect import bisect
from functools import reduce
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import read_documents, texts_of
from rarebalance.workspace import materialize

_MALE, _FEMALE = r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|господин", r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|госпожа"
_DEGREE = r"(?:Dr|Prof)\.?"
_NAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+"
#: A digit of a number with the separators before it, and the start of another number after a space.
_NEXT, _OTHER = r"(?:\(0\)|[ ./()-]){0,3}\d", r" \(?0[1-9](?:[ ./()-]{0,2}\d){6}"
_DATE = r"\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-)(?:\d{4}|\d\d)(?![./-]?\d)"
#: North American numbers, 8 to 15 digits after a plus sign or a trunk zero, and other numbers in three groups.
_PHONE = (
    r"(?<!\w)\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![\w-])"
    rf"|(?<!\w)(?<!\d[./-])(?<![\s=(,]\.)(?!{_DATE})(?:\+\(?[1-9]|\(?0(?=0?[1-9])){_NEXT}(?:{_NEXT}){{6}}(?:(?!{_OTHER}){_NEXT}){{0,7}}(?!\w)"
    r"|(?<![\w.])(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4}(?![\w-])"
)
#: International numbers as long as a card's.
_LONG_PHONE = r"(?:(?<=\+)[1-9](?:[ -]?\d){2}|00[1-9])(?:[ -]?\d){10,12}(?![ -]?\d)"
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")

#: Kind, a character that must occur for the pattern to be tried (or none), and the pattern.
DETECTORS = (
    ("email", "@", re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@(?:[\w-]+\.)+[^\W\d_]{2,}")),
    ("secret", "", re.compile(r"(?i)(?:token|secret|password|api_?key|access_?key)\s*[=:]\s*(?:(?<=[\s=:])[\"'](?=[\w+/.=-]{12,}[\"'])|(?=[a-z+/_=-]*\d))([\w+/.=-]{11,}[\w+/=-])")),
    ("ip", ".", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)", re.A)),
    ("ssn", "-", re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", re.A)),
    ("card", "", re.compile(rf"(?<![\w.-])(?!{_LONG_PHONE})\d(?:[ -]?\d){{12,18}}(?![\w-])", re.A)),
    ("phone", "", re.compile(_PHONE, re.A)),
    ("male", "", re.compile(rf"(?<!\w)(?:{_MALE})(?: {_DEGREE})* (?!{_DEGREE} )({_NAME}(?: {_NAME})?)")),
    ("female", "", re.compile(rf"(?<!\w)(?:{_FEMALE})(?: {_DEGREE})* (?!{_DEGREE} )({_NAME}(?: {_NAME})?)")),
    ("person", "", re.compile(rf"(?<!\w)(?:{_DEGREE} )+(?!{_DEGREE} )({_NAME}(?: {_NAME})?)")),
)
#: Kinds of names; titles such as Dr. tell no gender.
NAMES = ("male", "female", "person")
_WORD = re.compile(rf"(?<!\w){_NAME}(?!\w)")
_DIGIT, _TITLE = re.compile(r"\d", re.A).search, re.compile(rf"(?:{_MALE}|{_FEMALE}|{_DEGREE}) ").search

_FIRST_NAMES = {
    ("male", "latin"): "Adam Bruno Carl Daniel Erik Felix Hugo Ivan Jonas Leo Marco Noah Oscar Paul Simon Victor".split(),
    ("female", "latin"): "Ada Bella Clara Diana Emma Flora Greta Helen Irma Julia Laura Maria Nora Olga Rosa Sara".split(),
    ("person", "latin"): "Alex Charlie Jamie Jules Kim Robin Sascha Toni".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("female", "cyrillic"): "Анна Вера Галина Дарья Елена Ирина Мария Ольга".split(),
    ("person", "cyrillic"): "Валя Женя Саша Шура".split(),
}
#: Draws in an entity's own length; when all fail, its format is nearly used up and later draws are longer.
_SAME_LENGTH = 6
_SYLLABLES = {"latin": "ba den dor fel gar hol ker lan mar ner pol ren sel tor vin wel".split(), "cyrillic": "бар вол гор дам зор кар лен мир нов пол рад сел тур хол чер яр".split(), "greek": "βαρ γελ δομ ζαν θεκ καλ λαμ μιν νικ παρ ραν σολ ταν φιλ χαρ ψαλ".split(), "han": list("安博晨达恩方国海佳凯林明宁平山文")}
_SCRIPTS = (("cyrillic", re.compile("[а-яё]")), ("greek", re.compile("[α-ωά-ώ]")), ("han", re.compile("[㐀-鿿]")))


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Non-overlapping ``(start, end, kind, entity)`` of the entities of a text; earlier detectors win."""
    found, has_digit, has_title = [], bool(_DIGIT(text)), bool(_TITLE(text))

    def add(start: int, end: int, kind: str, entity: str) -> None:
        at = bisect(found, (start,))
        if (not at or found[at - 1][1] <= start) and (at == len(found) or end <= found[at][0]):
            found.insert(at, (start, end, kind, entity))

    for kind, needed, pattern in DETECTORS:
        if needed not in text or not (has_title if kind in NAMES else has_digit or kind in ("email", "secret")):
            continue
        searched = text
        if kind == "phone" and found:  # a number may stand next to an entity of digits
            ends = [0, *(end for _, end, *_ in found)]
            searched = "".join(text[a:start] + "_" * (end - start) for a, (start, end, *_) in zip(ends, found)) + text[ends[-1] :]
        for match in pattern.finditer(searched):
            start, end = match.span(match.lastindex or 0)
            add(start, end, kind, canonical(kind, text[start:end]))
    people = [(kind, entity) for _, _, kind, entity in found if kind in NAMES]
    found[:] = [(start, end, *(same_person(kind, entity, people) if kind in NAMES else (kind, entity))) for start, end, kind, entity in found]
    titled = [(text[start:end].lower(), kind, entity) for start, end, kind, entity in found if kind in NAMES]
    names = {part: (kind, entity) for name, kind, entity in reversed(titled) for part in name.split()}
    names |= {name: (kind, entity) for name, kind, entity in titled}
    words = list(_WORD.finditer(text)) if names else []
    for word, after in zip(words, [*words[1:], None]):
        start, end = word.span()
        if after and text[end : after.start()] == " " and text[start : after.end()].lower() in names:
            end = after.end()
        if text[start:end].lower() in names:
            add(start, end, *names[text[start:end].lower()])
    return found


def same_person(kind: str, name: str, people: list[tuple[str, str]]) -> tuple[str, str]:
    """The fullest name among a document's people that ``name`` is a part of; of equals the first with a gender."""
    fits = [p for p in people if set(name.split()) <= set(p[1].split()) and (p[0] == kind or "person" in (p[0], kind))]
    return max(fits, key=lambda p: (len(p[1].split()), p[0] != "person"))


def canonical(kind: str, value: str) -> str:
    """What all notations of an entity have in common."""
    if kind == "phone":
        digits = re.sub(r"\D", "", value.replace("(0)", ""))
        return "+" + digits if value.startswith("+") else re.sub("^00", "+", digits)
    if kind in ("card", "ssn"):
        return re.sub(r"\D", "", value)
    return value if kind == "secret" else value.lower()


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def draw(key: bytes, kind: str, entity: str, attempt: int) -> str:
    """The surrogate of a canonical entity at the given attempt, in canonical form."""
    seed = hmac.new(key, f"{kind}\0{attempt}\0{entity}".encode(), hashlib.sha512).digest()
    longer = max(0, attempt + 1 - _SAME_LENGTH)
    stream = int.from_bytes(seed * (1 + (len(entity) + longer) // 40), "big")

    def pick(n: int) -> int:
        nonlocal stream
        stream, choice = divmod(stream, n)
        return choice

    if kind == "ip":
        if longer:  # the documentation range of the longer addresses
            return "2001:db8:" + ":".join(f"{1 + pick(65535):x}" for _ in range(6))
        return ".".join(str(1 + pick(254)) for _ in range(4))
    if kind in NAMES:
        script = next((name for name, letters in _SCRIPTS if letters.search(entity)), "latin")
        names = _FIRST_NAMES.get((kind, script), _SYLLABLES[script])
        last = "".join(_SYLLABLES[script][pick(16)] for _ in range(3 + attempt))
        return f"{names[pick(len(names))].lower()} {last}" if " " in entity else last
    if kind == "phone":  # the country code or trunk zero stays
        code = _COUNTRY.match(entity)
        kept = code.end() if code else int(entity[0] == "0") or max(0, len(entity) - 10)
        return entity[:kept] + str(1 + pick(9)) + "".join(str(pick(10)) for _ in range(len(entity) - kept - 1 + longer))
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-fA-F]+", entity)
    name, at, domain = entity.partition("@") if kind == "email" else (entity, "", "")
    if not any(map(str.isalnum, name)):
        name = "x" * len(name)
    name += ("0" if hexadecimal or kind in ("card", "ssn") else "x") * longer

    def like(c: str) -> str:
        if c.isascii() and c.isdigit() and not hexadecimal:
            return str(pick(10))
        if hexadecimal:
            digit = "0123456789abcdef"[pick(16)]
            return digit.upper() if c.isupper() else digit
        if "а" <= c.lower() <= "я":
            letter = chr(ord("а") + pick(32))
        elif c.isalpha():
            letter = chr(ord("a") + pick(26))
        else:
            return str(pick(10)) if c.isalnum() else c
        return letter.upper() if c.isupper() else letter

    drawn = "".join(map(like, name))
    if kind == "card" and _luhn(entity) == 0:
        drawn = drawn[:-1] + str((10 - _luhn(drawn[:-1] + "0")) % 10)
    if kind == "email":
        host, dot, top = domain.rpartition(".")
        drawn += at + "".join(map(like, host)) + dot + top
    return drawn


def in_notation(kind: str, original: str, surrogate: str) -> str:
    """The surrogate with the separators and letter case of the original mention."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(("00" if surrogate[0] == "+" and original[0] != "+" else "") + surrogate.lstrip("+"))
        return re.sub(r"\(0\)|\d", lambda m: m[0] if m[0] == "(0)" else next(digits), original) + "".join(digits)
    if kind in NAMES:
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "email" and original != original.lower():
        return "".join(s.upper() if o.isupper() else s for o, s in zip_longest(original, surrogate, fillvalue=""))
    return surrogate


def surrogate_of_part(entity: str, original: str, surrogate: str) -> str:
    """The word of a full name's surrogate that stands for one word of the name."""
    words = entity.split(" ")
    return surrogate.split(" ")[words.index(original.lower())] if len(words) == 2 and " " not in original else surrogate


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``entity`` and a ``surrogate`` that no other entity has and that is no entity itself."""

    def drawing(attempt):
        def drawn(batches):
            for batch in batches:
                rows = zip(batch["kind"].to_pylist(), batch["entity"].to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([draw(key, k, e, attempt) for k, e in rows], pa.string())], ["kind", "entity", "surrogate"])
        return drawn

    pool = F.when(F.col("kind").isin(*NAMES), "name").otherwise(F.col("kind")).alias("pool")  # all names differ, whatever the gender
    settled, open_, attempt = [], entities, 0
    while True:
        drawn = open_.select("kind", "entity").mapInArrow(drawing(attempt), "kind string, entity string, surrogate string")
        taken = reduce(DataFrame.unionByName, [entities.select(pool, F.col("entity").alias("surrogate")), *(s.select(pool, "surrogate") for s in settled)])
        first = drawn.groupBy(pool, "surrogate").agg(F.min(F.struct("kind", "entity")).alias("first"))
        accepted = materialize(first.join(taken, ["pool", "surrogate"], "left_anti").select("first.kind", "first.entity", "surrogate"), "surrogates")
        settled.append(accepted)
        open_ = materialize(open_.select("kind", "entity").join(accepted, ["kind", "entity"], "left_anti"), "open-entities")
        attempt += 1
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def replace_entities(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with surrogates in the text, and ``n_replaced``.

    Null texts stay null; rows without entities come back unchanged, repeated rows alike.
    """
    # Rows may share an id or have none, so the text is part of the key.
    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.xxhash64("doc_id", "text"))

    def detected(batches):
        for batch in batches:
            rows = [
                (doc, start, end, kind, text[start:end], entity)
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for start, end, kind, entity in find_entities(text)
            ]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "start", "end", "kind", "original", "entity"])

    mentions = materialize(texts.mapInArrow(detected, "doc_id long, start int, end int, kind string, original string, entity string"), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    edits = (
        mentions.distinct().join(surrogates, ["kind", "entity"])
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "original", "entity", "surrogate"))).alias("edits"))
    )

    def edited(batches):
        for batch in batches:
            out, counts = [], []
            for text, edits in zip(batch["text"].to_pylist(), batch["edits"].to_pylist()):
                parts, at, n = [], 0, 0
                for e in edits or ():
                    if e["start"] >= at and text and text[e["start"] : e["end"]] == e["original"]:  # rows may share an id
                        surrogate = surrogate_of_part(e["entity"], e["original"], e["surrogate"]) if e["kind"] in NAMES else e["surrogate"]
                        parts += [text[at : e["start"]], in_notation(e["kind"], e["original"], surrogate)]
                        at, n = e["end"], n + 1
                out.append("".join([*parts, text[at:]]) if n else text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch["rest"], pa.array(out, pa.string()), pa.array(counts, pa.int64())], ["rest", "text", "n_replaced"])

    rows = docs.select(F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).alias("doc_id"), F.col(text_col).alias("text"), F.struct(*(c for c in docs.columns if c != text_col)).alias("rest"))
    rest = rows.schema["rest"].dataType.simpleString()
    return rows.join(edits, "doc_id", "left").select("rest", "text", "edits").mapInArrow(edited, f"rest {rest}, text string, n_replaced long").select(
        *(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns), "n_replaced"
    )


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret in the session setting ``rarebalance.surrogate.key``, or a new random one.

    Whoever knows the key can test guesses against the surrogates. Set it to get the same ones in every run.
    """
    key = spark.conf.get("rarebalance.surrogate.key", None)
    return key.encode() if key else secrets.token_bytes(32)


def replace_in_stored_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All stored documents with their personal data replaced."""
    return replace_entities(read_documents(spark, data_dir).select("doc_id", "text"), key or surrogate_key(spark))
