"""Plan-level properties: no row-at-a-time Python, reproducible generation, CSV round trips."""

from __future__ import annotations

import tempfile

import pytest

from rarebalance import schemas
from rarebalance.operators.scaling import fit_scaler
from rarebalance.plans import common, profiling, scorelog


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [profiling.class_summary, profiling.correlation_matrix,
                                 scorelog.score_log_evaluation])
def test_no_row_at_a_time_python(spark, sf01, job):
    plan = _physical(job(spark, sf01))
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _physical(common.rare_clean(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "card_id" not in read_schema and "ingested_at" not in read_schema
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(class)" in pushed and "EqualTo(class,1)" in pushed


def test_scaler_golden_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    scaler = fit_scaler(df, ["x"])
    assert round(scaler.stds["x"], 6) == 3.535534
    got = [round(r.x, 6) for r in scaler.transform(df).orderBy("x").collect()]
    assert got == [-0.848528, -0.565685, -0.282843, 1.697056]
    constant = fit_scaler(spark.createDataFrame([(4.0,), (4.0,)], "x double"), ["x"])
    assert constant.stds["x"] == 1.0


def test_declared_types_are_enforced(spark, sf01):
    df = common.payments(spark, sf01)
    assert [f.dataType.simpleString() for f in df.schema.fields] == \
        [f.dataType.simpleString() for f in schemas.CARD_TXN.fields]
