"""From raw documents to packed training sequences.

Each stage works on all documents its predecessor kept. Rows that share an id, or have none, stay in the
quality stage if any of them is good. The exact-copy stage leaves one row of each id and text, and rows
without an id stay there if no other row has their text. :func:`run` writes every stage's result to the
shared folder before the next one starts, so a lost executor costs no earlier stage again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance.llm.blocks import read_documents
from rarebalance.llm.exact import mark_exact_copies
from rarebalance.llm.jaccard import link_similar_texts
from rarebalance.llm.packing import pack_corpus
from rarebalance.llm.pii import replace_entities, surrogate_key
from rarebalance.llm.quality import score_quality
from rarebalance.workspace import materialize


def _among(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id, null too, is among the kept ones."""
    return docs.join(kept.select(F.col("doc_id").alias("kept_id")), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _among(docs, scores.where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, compared without white space."""
    def key(digest):
        return F.concat_ws(" ", digest, F.col("doc_id").cast("string"))

    kept = mark_exact_copies(docs).where("kept").select(key(F.col("text_sha256")).alias("key"))
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), " \t\n\v\f\r", "").cast("binary"), 256)
    return docs.withColumn("key", key(digest)).join(kept, "key", "left_semi").dropDuplicates(["key"]).drop("key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares most of its five-word shingles."""
    return _among(docs, link_similar_texts(docs).where("doc_id <=> component_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, their length counted anew."""
    replaced = replace_entities(docs, surrogate_key(spark)).drop("n_replaced")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII surrogates", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
