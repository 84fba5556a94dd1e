"""Tables of text, boolean and number columns: generator, quality scores, inferred types and comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import floor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarebalance.operators.inference import infer_types
from rarebalance.plans import mixed
from rarebalance.sources.tables import MissingColumnsError

NUMBERS = ["age", "months_insured", "visits", "claimed", "paid_before"]
CATEGORIES = ["region", "channel", "product", "has_lawyer"]


def clean_frame(folder: str) -> pd.DataFrame:
    """The clean claims by pandas."""
    df = pd.read_parquet(f"{folder}/claim.parquet").dropna()
    return df.sort_values("claim_id").drop_duplicates([c for c in df.columns if c != "claim_id"])


def plain_quality(real: pd.DataFrame, made: pd.DataFrame) -> tuple[float, float]:
    """Column shapes and pair trends, row by row."""
    def overlap(a: list, b: list) -> float:
        p, q = Counter(a), Counter(b)
        return 1 - sum(abs(p[v] / len(a) - q[v] / len(b)) for v in p | q) / 2

    shapes, codes, numbers = [], {}, {}
    for c in NUMBERS:
        a, b = (df[c].astype(float).to_numpy() for df in (real, made))
        finite_a, finite_b = (np.sort(x[np.isfinite(x)]) for x in (a, b))
        at = np.concatenate([finite_a, finite_b])
        shapes.append(1 - np.abs(np.searchsorted(finite_a, at, "right") / len(finite_a) - np.searchsorted(finite_b, at, "right") / len(finite_b)).max())
        low, high = finite_a[0], finite_a[-1]
        codes[c] = [["missing" if np.isnan(x) else "below" if x < low else "above" if x > high else 0 if low == high
                     else min(9, floor(10 * (x - low) / (high - low))) for x in side] for side in (a, b)]
        numbers[c] = a, b
    for c in CATEGORIES:
        codes[c] = [[None if pd.isna(v) else v for v in df[c]] for df in (real, made)]
        shapes.append(overlap(*codes[c]))
    trends = []
    for x, y in combinations([*CATEGORIES, *NUMBERS], 2):
        if x in numbers and y in numbers:
            r = []
            for side in (0, 1):
                pair = np.array([numbers[x][side], numbers[y][side]])
                r.append(np.corrcoef(pair[:, np.isfinite(pair).all(axis=0)])[0, 1])
            trends.append(1 - abs(r[0] - r[1]) / 2)
        else:
            trends.append(overlap(*(list(zip(codes[x][side], codes[y][side])) for side in (0, 1))))
    return float(np.mean(shapes)), float(np.mean(trends))


def test_batch_scores_equal_a_plain_version(spark, sf01):
    real = clean_frame(sf01)
    real = real[real.outcome == "suspect"]
    batches = pd.read_parquet(f"{sf01}/claim_generated.parquet")
    rows = mixed.mixed_quality_report(spark, sf01).collect()
    assert len(rows) == batches.batch_id.nunique()
    for r in rows:
        shapes, trends = plain_quality(real, batches[batches.batch_id == r.batch_id])
        assert (r.column_shapes, r.column_pair_trends, r.overall) == pytest.approx((shapes, trends, (shapes + trends) / 2), abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_balanced_table_keeps_every_claim_and_resembles_the_rare_ones(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    table = mixed.balance_mixed_table(spark, folder, output=str(tmp_path)).toPandas()
    claims = clean_frame(folder)
    rare = claims[claims.outcome == "suspect"]
    assert sorted(table.position) == list(range(2 * (len(claims) - len(rare))))
    real, made = table[table.claim_id.notna()], table[table.claim_id.isna()]
    columns = list(claims.columns)
    assert set(map(tuple, real[columns].astype(object).to_numpy())) == set(map(tuple, claims.astype(object).to_numpy()))
    assert (made.outcome == "suspect").all() and made.drop(columns="claim_id").notna().all(axis=None)
    for c in CATEGORIES:
        shares = pd.concat([rare[c].value_counts(normalize=True), made[c].value_counts(normalize=True)], axis=1)
        assert set(made[c]) <= set(rare[c]) and (shares.fillna(0).diff(axis=1).iloc[:, 1].abs() <= 0.1).all()
    for c in NUMBERS:
        assert made[c].between(rare[c].min(), rare[c].max()).all() and (made[c].round(2) == made[c]).all()
    assert sum(plain_quality(rare, made)) / 2 >= 0.75
    counts = {(r.stage, r.outcome): r["count"] for r in spark.read.parquet(f"{tmp_path}/counts").collect()}
    assert counts["before", "suspect"] == len(rare) and counts["after", "suspect"] == len(claims) - len(rare)
    assert spark.read.option("header", True).csv(f"{tmp_path}/synthetic").count() == len(made)
    again = mixed.balance_mixed_table(spark, folder, output=str(tmp_path / "again")).toPandas()
    assert again.sort_values("position").astype(str).to_numpy().tolist() == table.sort_values("position").astype(str).to_numpy().tolist()


def test_any_label_column_can_be_balanced(spark, sf001, tmp_path):
    table = mixed.balance_mixed_table(spark, sf001, label_col="has_lawyer", rare=True, output=str(tmp_path))
    counts = {r.has_lawyer: r["count"] for r in table.groupBy("has_lawyer").count().collect()}
    assert counts[True] >= counts[False]
    with pytest.raises(MissingColumnsError, match="claim_id.*outcome"):
        mixed.balance_mixed_table(spark, sf001, label_col="target")


def test_types_of_an_uploaded_table(spark, sf01, tmp_path):
    found = {r.column_name: r for r in mixed.infer_csv_types(spark, sf01, output=str(tmp_path / "typed")).collect()}
    assert {name: r.data_type for name, r in found.items()} == {
        "policy": "string", "region": "string", "outcome": "string", "postcode": "long", "serial": "double", "has_lawyer": "boolean",
        "age": "long", "visits": "string", "reserve": "double", "claimed": "double", "remark": "double"}
    typed = spark.read.parquet(str(tmp_path / "typed"))
    assert dict(typed.dtypes) == {"line_no": "bigint"} | {n: r.data_type.replace("long", "bigint") for n, r in found.items()}
    nulls = typed.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in found]).first()
    assert nulls.asDict() == {n: r.missing for n, r in found.items()}


@pytest.mark.parametrize("cells, kind", [
    (["true", "FALSE", None], "boolean"), (["true", "1"], "string"), ([" 12 ", "-7", "NA"], "long"), (["12", "9223372036854775808"], "double"),
    (["1", "2.5", ""], "double"), (["1", "inf"], "double"), (["NA", None, "#N/A N/A"], "double"), (["1", " NA"], "string"), (["tRUE"], "string"), (["\t1"], "string"),
])
def test_one_cell_decides_a_type(spark, cells, kind):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert infer_types(df, ["c"])["c"] == (kind, sum(c in (None, "", "NA", "#N/A N/A") for c in cells))
    assert infer_types(df.union(spark.createDataFrame([("abc",)], "c string")), ["c"])["c"][0] == "string"
