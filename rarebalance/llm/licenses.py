"""Licence statements found by a positional index of their rarest words.

Each template is a usual statement with a mandatory key phrase. The document frequencies of the
key phrases' words are counted over the corpus, and the rarest word of each phrase becomes its entry
in the index. Where a file holds that word, the other words of the phrase are checked at their
relative positions, and the rest of the statement gives the score. Everything runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import read_documents


@dataclass(frozen=True)
class Template:
    """A licence statement; ``before`` and ``after`` are the usual words around the key phrase."""

    label: str
    key: str
    before: str = ""
    after: str = ""
    base: bool = False


TEMPLATES = (
    Template("mit", "mit license", before="released under the", base=True),
    Template("apache", "apache license", before="licensed under the", after="version 2 0", base=True),
    Template("gpl", "general public license", before="licensed under the gnu", after="version 3", base=True),
    Template("lgpl", "lesser general public license", before="licensed under the gnu"),
    Template("agpl", "affero general public license", before="licensed under the gnu"),
    Template("mpl", "mozilla public license", before="subject to the terms of the", after="v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms", after="with or without modification are permitted"),
    Template("cc", "licensed under cc", after="by nc 4 0"),
    Template("cc", "creative commons attribution", before="licensed under a"),
)

#: Runs of characters that are no word: all of ASCII but digits and lower-case letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # The only other letters whose lower case holds an ASCII letter; they must stay what they are.
    kept = F.when(text.rlike("[Kİ]"), F.translate(text, "Kİ", "")).otherwise(text)
    return F.filter(F.split(F.lower(kept), _BETWEEN_WORDS), lambda w: w != "")


def rarest_words(words: DataFrame, templates: tuple[Template, ...]) -> dict[str, str]:
    """For each key phrase its word with the highest inverse document frequency in ``words``."""
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    found = words.agg(*(F.count_if(F.array_contains("words", w)).alias(w) for w in vocabulary)).first()
    return {t.key: min(t.key.split(), key=lambda w: (found[w], w)) for t in templates}


def _places(template: Template, rarest: str) -> Column:
    """Positions in ``words`` where the key phrase starts."""
    key = template.key.split()
    at = key.index(rarest)
    entries = F.filter(F.transform("words", lambda w, i: F.when(w == rarest, i - at)), lambda start: start >= 0)
    rest = [(k, w) for k, w in enumerate(key) if k != at]
    return F.filter(entries, lambda start: reduce(lambda a, b: a & b, (F.get("words", start + k).eqNullSafe(F.lit(w)) for k, w in rest), F.lit(True)))


def _completeness(template: Template, places: Column) -> Column:
    """Largest share of the statement's words found in place around any of the key phrase's places."""
    key, before, after = template.key.split(), template.before.split(), template.after.split()
    around = [*((k - len(before), w) for k, w in enumerate(before)), *((k + len(key), w) for k, w in enumerate(after))]

    def share(start: Column) -> Column:
        hits = (F.when((start + k >= 0) & F.get("words", F.greatest(start + k, F.lit(0))).eqNullSafe(F.lit(w)), 1).otherwise(0) for k, w in around)
        return (reduce(lambda a, b: a + b, hits, F.lit(len(key))) / F.lit(len(key) + len(around))).cast("double")

    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the licences it states.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest start of the
    base phrases' places (null without any); ``base_labels`` and ``labels``: distinct labels, sorted and
    joined by commas; ``score``: how much of the most complete statement is there. A null or empty text
    has no words and no labels.
    """
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    rarest = rarest_words(words, templates)
    # Files without any entry of the index skip the phrase checks.
    indexed = F.arrays_overlap("words", F.array(*map(F.lit, sorted(set(rarest.values())))))
    none = F.array().cast("array<int>")
    rows = words.select("doc_id", "words", indexed.alias("indexed"))
    rows = rows.select("*", *(F.when(F.col("indexed"), _places(t, rarest[t.key])).otherwise(none).alias(f"places_{i}") for i, t in enumerate(templates)))
    base = F.flatten(F.array(*(F.col(f"places_{i}") for i, t in enumerate(templates) if t.base)))

    def labels(chosen) -> Column:
        found = F.array(*(F.when(F.size(f"places_{i}") > 0, t.label) for i, t in enumerate(templates) if chosen(t)))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(found))), ",")

    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(lambda t: t.base).alias("base_labels"), labels(lambda t: True).alias("labels"),
        F.greatest(*(F.when(F.size(f"places_{i}") > 0, _completeness(t, F.col(f"places_{i}"))).otherwise(0.0) for i, t in enumerate(templates))).alias("score"),
    )


def scan_stored_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of all stored documents."""
    return scan_licenses(read_documents(spark, data_dir))
