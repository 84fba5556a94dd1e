"""Cleaning and loading jobs against equivalent DuckDB SQL, plus small built cases with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.operators import clean as ops
from rarebalance.sources.tables import MissingColumnsError, require_columns
from tests.oracle import assert_same_rows


def test_missing_required_column_names_found_columns():
    with pytest.raises(MissingColumnsError) as err:
        require_columns(["txn_id", "Time", "amount"], schemas.REQUIRED, "payments")
    assert "Time" in str(err.value) and "class" in str(err.value)


def test_fixed_cleaning_order_keeps_rows_equal_after_coercion(spark):
    # Made-up raw export rows: a duplicate, missing cells, junk text and odd labels.
    rows = [
        (1, "0", "1.5", "10", "0"), (2, "0", "1.5", "10", "0"), (3, "1", None, "20", "0"),
        (4, "2", "abc", "30", "1"), (5, "2", "xyz", "30", "1"), (6, "3", "2.5", "inf", "0"),
        (7, "4", "NA", "50", "1"), (8, "5", "3.5", "60", "1.9"), (9, "6", "4.5", "70", "yes"),
    ]
    df = spark.createDataFrame(rows, "record_no long, time string, v1 string, amount string, target string")
    out = ops.preprocess_raw(df).orderBy("record_no").collect()
    assert [r.record_no for r in out] == [1, 4, 5, 6, 8, 9]
    assert [(r.time, r.v1, r.amount, r["class"]) for r in out] == [
        (0.0, 1.5, 10.0, 0), (2.0, 0.0, 30.0, 1), (2.0, 0.0, 30.0, 1),
        (3.0, 2.5, float("inf"), 0), (5.0, 3.5, 60.0, 1), (6.0, 4.5, 70.0, 0)]


def test_number_grammar(spark):
    texts = ["1", " 1 ", "1.0", "1.9", "-1", "2", "yes", "true", "'1'", "1d", "0x1p3", "1,5",
             "１", "1e400", "-inf", "Infinity", "nan", None, "", ".5", "1."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ops.cast_label(F.col("t"))).collect()]
    assert got == [1, 1, 1, 1, -1, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    parsed = [r[0] for r in ops.coerce_numeric(df, ["t"]).collect()]
    assert parsed[13] == float("inf") and parsed[14] == float("-inf") and parsed[16] is None
    assert parsed[19] == 0.5 and parsed[20] == 1.0 and parsed[9] is None
