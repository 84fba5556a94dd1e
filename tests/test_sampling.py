"""Laws of the seeded split and shuffle, SMOTE and the generator."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rarebalance.operators.ordering import class_quotas, seeded_positions, stratified_split
from rarebalance.plans import common, sampling


def _ids(spark, n, rare_every=37):
    return spark.range(n).select(F.col("id").alias("txn_id"),
                                 (F.col("id") % rare_every == 0).cast("int").alias("class"))


def test_split_quotas_exact_and_partition_independent(spark):
    df = _ids(spark, 5000)
    counts = {r["class"]: r["count"] for r in df.groupBy("class").count().collect()}
    quotas = class_quotas(counts, 0.2)
    a = stratified_split(df.repartition(7), "class", "txn_id", 0.2, 42)
    b = stratified_split(df.coalesce(1), "class", "txn_id", 0.2, 42, buckets=64)
    got = {r["class"]: r["count"] for r in a.filter("split = 'test'").groupBy("class").count().collect()}
    assert got == quotas
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 5000


def test_split_does_not_depend_on_the_number_of_buckets(spark):
    df = _ids(spark, 3000, 11)
    one = sorted(stratified_split(df, "class", "txn_id", 0.2, 7, buckets=1).collect())
    assert one == sorted(stratified_split(df, "class", "txn_id", 0.2, 7, buckets=32).collect())


def test_positions_are_a_permutation_and_reproducible(spark):
    df = _ids(spark, 4000)
    a = seeded_positions(df.repartition(5), ["txn_id"], 42)
    b = seeded_positions(df.coalesce(1), ["txn_id"], 42, buckets=128)
    pos = sorted(r.position for r in a.collect())
    assert pos == list(range(4000))
    assert sorted(a.collect()) == sorted(b.collect())
    c = seeded_positions(df, ["txn_id"], 43)
    assert sorted(a.collect()) != sorted(c.collect())


def test_balanced_dataset_keeps_every_row_once(spark, sf01):
    out = sampling.balanced_dataset(spark, sf01)
    n = out.count()
    assert sorted(r.position for r in out.select("position").collect()) == list(range(n))
    assert out.filter("txn_id is not null").count() == common.clean(spark, sf01).count()
    assert out.filter("gen_row_id is not null and class = 1").count() == common.generated(spark, sf01).count()
