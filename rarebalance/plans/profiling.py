"""Profiling jobs: summaries, class balance, per-class statistics, histograms and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance import schemas
from rarebalance.operators import profile as ops
from rarebalance.operators.correlation import pairwise_correlations
from rarebalance.operators.counts import stage_balance
from rarebalance.operators.ordering import class_quotas
from rarebalance.plans.common import (
    CLEAN_FINITE_SQL,
    CLEAN_PAYMENTS_SQL,
    DATA_SQL,
    FEATURE_SQL,
    clean,
    clean_finite,
    finite_sql,
    generated,
    nan_sql,
    quoted,
)
from rarebalance.sources.tables import read_table


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset summary of card_txn as stored ('raw') and of the clean payments ('clean')."""
    raw = read_table(spark, data_dir, "card_txn")
    parts = [ops.dataset_info(raw).select(F.lit("raw").alias("stage"), "*"),
             ops.dataset_info(clean(spark, data_dir)).select(F.lit("clean").alias("stage"), "*")]
    return parts[0].unionByName(parts[1])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, percentage and rank of every class value of the clean payments."""
    return ops.class_distribution(clean(spark, data_dir))


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genuine and fraud counts, shares and the integer imbalance ratio of the clean payments."""
    return ops.imbalance_ratio(clean(spark, data_dir))


def balance_target(spark: SparkSession, data_dir: str, manual: int | None = None) -> DataFrame:
    """Fraud rows needed to reach parity with genuine payments (signed), or the manual count."""
    return ops.balance_target(clean(spark, data_dir), manual=manual)


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and feature: count, mean, sample std, min, exact quartiles and max."""
    return ops.class_summary(clean(spark, data_dir))


def approx_class_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As class_summary, with quartiles from Spark's bounded-memory quantile sketch.

    Each quartile is a value of the group whose rank is within n / accuracy of the exact rank, and
    memory per group is bounded by the sketch rather than by the number of distinct values.
    """
    df = clean(spark, data_dir).filter(F.col(schemas.LABEL).isin(0, 1))
    long = df.unpivot([schemas.LABEL], schemas.FEATURES, "feature", "value") \
        .filter(F.col("value").isNotNull())
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy(schemas.LABEL, "feature").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
    return out.select(schemas.LABEL, "feature", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest payment amount per class of the clean payments."""
    return ops.amount_by_class(clean(spark, data_dir))


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin density histograms of amount, time and v1-v5 per class, each over its own range."""
    return ops.density_histogram(clean(spark, data_dir))


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hundred-bin count histogram of amounts per class."""
    return ops.count_histogram(clean(spark, data_dir))


def cap_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """All finite fraud amounts and the 5,000 finite genuine amounts with the smallest txn_id."""
    return ops.cap_majority(clean(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of amounts per class, the genuine class capped at its first 5,000 rows."""
    capped = ops.cap_majority(clean(spark, data_dir))
    return ops.box_stats(capped.withColumnRenamed("amount", "value"), [schemas.LABEL])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of data columns, label included (465 pairs)."""
    corr = pairwise_correlations(clean(spark, data_dir), schemas.DATA_COLUMNS)
    return corr.select("col_a", "col_b", "corr")


def balance_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, totals and ratio before and after appending every delivered synthetic row."""
    before = clean(spark, data_dir).select(schemas.LABEL)
    after = before.unionByName(generated(spark, data_dir).select(schemas.LABEL))
    return stage_balance({"before": before, "after": after})


def split_summary(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Rows, fraud rows and fraud share of the train and test sets, and of train after SMOTE.

    The figures follow from the class counts and the split quotas alone, so only class counts are
    computed; the split itself is not materialised.
    """
    df = clean_finite(spark, data_dir)
    counts = {r[0]: r[1] for r in df.groupBy(schemas.LABEL).count().collect()}
    quota = class_quotas(counts, test_share)
    test = {c: quota[c] for c in counts}
    train = {c: counts[c] - quota[c] for c in counts}
    def row(name, part, smote=False):
        rows = sum(part.values())
        rare = part.get(1, 0)
        if smote:
            added = max(0, part.get(0, 0) - rare)
            rows, rare = rows + added, rare + added
        return (name, rows, rare, rare / rows if rows else None)
    data = [row("train", train), row("test", test), row("train_smote", train, smote=True)]
    return spark.createDataFrame(data, "split string, rows long, rare long, rare_share double")


def approx_duplicate_rows(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Exact row count, estimated distinct data rows (HyperLogLog++) and their difference.

    Values are normalised first so that every NaN, and -0.0 and 0.0, hash alike; NULL takes part as
    a value. Memory per task is the sketch's, whatever the table size.
    """
    raw = read_table(spark, data_dir, "card_txn")
    cols = []
    for c in schemas.DATA_COLUMNS:
        x = F.col(c)
        if c != schemas.LABEL:
            x = F.when(F.isnan(x), F.lit(float("nan"))).otherwise(x + F.lit(0.0))
        cols.append(x.alias(c))
    agg = raw.agg(F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct(F.struct(*cols), rsd).alias("distinct_rows"))
    return agg.select("rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


# The results of the jobs above stated in DuckDB SQL, used to check them.

def _missing_cells(source_cols) -> str:
    parts = [f'CASE WHEN "{c}" IS NULL OR {nan_sql(chr(34) + c + chr(34))} THEN 1 ELSE 0 END'
             for c in schemas.FEATURES] + ['CASE WHEN "class" IS NULL THEN 1 ELSE 0 END']
    return " + ".join(parts)


def _info_sql(stage: str, source: str) -> str:
    fraud = 'count(*) FILTER (WHERE "class" = 1)'
    pct = f'100.0 * {fraud} / nullif(count("class"), 0)'
    return (f"SELECT '{stage}' AS stage, count(*) AS total_samples, "
            f"{len(schemas.DATA_COLUMNS) - 1}::BIGINT AS total_features, {fraud} AS fraud_count, "
            f'count(*) FILTER (WHERE "class" = 0) AS non_fraud_count, {pct} AS fraud_percentage, '
            f"100.0 - {pct} AS non_fraud_percentage, sum({_missing_cells(None)})::BIGINT AS missing_values, "
            f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {DATA_SQL} FROM {source})))::BIGINT "
            f"AS duplicate_rows FROM {source}")


DATASET_INFO_SQL = (f"WITH clean AS ({CLEAN_PAYMENTS_SQL}) "
                    f"{_info_sql('raw', 'card_txn')} UNION ALL {_info_sql('clean', 'clean')}")

CLASS_DISTRIBUTION_SQL = (
    f'SELECT "class", count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage, '
    f'(row_number() OVER (ORDER BY count(*) DESC, "class"))::INTEGER AS rank '
    f'FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY "class"')

IMBALANCE_RATIO_SQL = (
    'SELECT common, rare, 100.0 * common / n AS common_percentage, 100.0 * rare / n AS rare_percentage, '
    '(common // greatest(rare, 1))::BIGINT AS ratio FROM (SELECT count(*) FILTER (WHERE "class" = 0) AS common, '
    f'count(*) FILTER (WHERE "class" = 1) AS rare, count(*) AS n FROM ({CLEAN_PAYMENTS_SQL}))')

BALANCE_TARGET_SQL = (
    'SELECT common, rare, common - rare AS needed FROM (SELECT count(*) FILTER (WHERE "class" = 0) AS common, '
    f'count(*) FILTER (WHERE "class" = 1) AS rare FROM ({CLEAN_PAYMENTS_SQL}))')


def summary_sql(long: str, keys: str) -> str:
    return (f"SELECT {keys}, count(value) AS count, avg(value) AS mean, "
            f"CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min, "
            f"quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, "
            f"quantile_cont(value, 0.75) AS q75, max(value) AS max FROM ({long}) GROUP BY {keys}")


CLASS_SUMMARY_SQL = summary_sql(
    f'UNPIVOT (SELECT "class", {FEATURE_SQL} FROM ({CLEAN_PAYMENTS_SQL}) WHERE "class" IN (0, 1)) '
    f'ON {FEATURE_SQL} INTO NAME feature VALUE value', '"class", feature')

AMOUNT_BY_CLASS_SQL = (f'SELECT "class", avg(amount) AS mean_amount, max(amount) AS max_amount '
                       f'FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY "class"')


def _histogram_sql(long: str, keys: list, bins: int, density: bool) -> str:
    k = ", ".join(keys)
    guess = f"least(greatest(floor((value - lo) / w), 0), {bins - 1})"
    down = f"(CASE WHEN {guess} > 0 AND value < lo + {guess} * w THEN {guess} - 1 ELSE {guess} END)"
    up = f"CASE WHEN {down} < {bins - 1} AND value >= lo + ({down} + 1) * w THEN {down} + 1 ELSE {down} END"
    dens = ", count / (n * w) AS density" if density else ""
    return (
        f"WITH vals AS (SELECT * FROM ({long}) WHERE {finite_sql('value')}), "
        f"b0 AS (SELECT {k}, min(value) AS mn, max(value) AS mx, count(*) AS n FROM vals GROUP BY {k}), "
        f"bounds AS (SELECT {k}, n, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, "
        f"CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0), "
        f"b AS (SELECT *, (hi - lo) / {bins} AS w FROM bounds), "
        f"counted AS (SELECT {', '.join('vals.' + c for c in keys)}, ({up})::INTEGER AS bin, count(*) AS c "
        f"FROM vals JOIN b USING ({k}) GROUP BY ALL), "
        f"grid AS (SELECT b.*, r.range::INTEGER AS bin FROM b, range(0, {bins}) r), "
        f"joined AS (SELECT {', '.join('grid.' + c for c in keys)}, grid.bin, lo + grid.bin * w AS lo_edge, "
        f"CASE WHEN grid.bin = {bins - 1} THEN hi ELSE lo + (grid.bin + 1) * w END AS hi_edge, "
        f"coalesce(c, 0)::BIGINT AS count, n, w FROM grid LEFT JOIN counted USING ({k}, bin)) "
        f"SELECT {k}, bin, lo_edge, hi_edge, count{dens} FROM joined")


DENSITY_HISTOGRAM_SQL = _histogram_sql(
    f'UNPIVOT (SELECT "class", {quoted(schemas.PROFILE_FEATURES)} FROM ({CLEAN_PAYMENTS_SQL}) '
    f'WHERE "class" IN (0, 1)) ON {quoted(schemas.PROFILE_FEATURES)} INTO NAME feature VALUE value',
    ["feature", '"class"'], 50, True)

COUNT_HISTOGRAM_SQL = _histogram_sql(
    f'SELECT "class", amount AS value FROM ({CLEAN_PAYMENTS_SQL}) WHERE "class" IN (0, 1)',
    ['"class"'], 100, False)

CAP_MAJORITY_SQL = (
    f'WITH f AS (SELECT txn_id, "class", amount FROM ({CLEAN_PAYMENTS_SQL}) WHERE {finite_sql("amount")}) '
    'SELECT * FROM f WHERE "class" = 1 UNION ALL '
    'SELECT * FROM (SELECT * FROM f WHERE "class" = 0 ORDER BY txn_id LIMIT 5000)')


def box_sql(long: str, keys: str) -> str:
    return (f"WITH v AS ({long}), q AS (SELECT {keys}, quantile_cont(value, 0.25) AS q1, "
            f"quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {keys}) "
            f"SELECT {keys}, count(*) AS n, q1, median, q3, q3 - q1 AS iqr, "
            f"min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
            f"max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
            f"count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers "
            f"FROM v JOIN q USING ({keys}) GROUP BY {keys}, q1, median, q3")


BOX_STATS_SQL = box_sql(f'SELECT "class", amount AS value FROM ({CAP_MAJORITY_SQL})', '"class"')


def correlation_sql(source: str, columns, keys: str = "", extra: str = "") -> str:
    """Pearson correlation per pair (col_a after col_b) over rows where both values are finite."""
    ords = ", ".join(f"('{c}', {i})" for i, c in enumerate(columns))
    cols = ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in columns)
    key_sel = f"{keys}, " if keys else ""
    key_join = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys.split(", ")) if keys else "TRUE"
    return (
        f"WITH src AS (SELECT {key_sel}row_number() OVER () AS _row, {cols} FROM ({source})), "
        f"long AS (SELECT * FROM (UNPIVOT src ON {quoted(columns)} INTO NAME col VALUE value) "
        f"WHERE {finite_sql('value')}), ords(col, ord) AS (VALUES {ords}), "
        f"lo AS (SELECT long.*, ord FROM long JOIN ords USING (col)) "
        f"SELECT {', '.join('a.' + k for k in keys.split(', ')) + ', ' if keys else ''}"
        f"a.col AS col_a, b.col AS col_b, CASE WHEN count(*) < 2 OR var_pop(a.value) = 0 "
        f"OR var_pop(b.value) = 0 THEN NULL ELSE corr(a.value, b.value) END AS corr{extra} "
        f"FROM lo a JOIN lo b ON a._row = b._row AND a.ord > b.ord AND {key_join} GROUP BY ALL")


CORRELATION_MATRIX_SQL = correlation_sql(CLEAN_PAYMENTS_SQL, schemas.DATA_COLUMNS)

BALANCE_BEFORE_AFTER_SQL = (
    f'WITH before AS (SELECT "class" FROM ({CLEAN_PAYMENTS_SQL})), '
    'after AS (SELECT "class" FROM before UNION ALL SELECT "class" FROM generated_txn), '
    "s AS (SELECT 'before' AS stage, * FROM before UNION ALL SELECT 'after', * FROM after) "
    'SELECT stage, count(*) FILTER (WHERE "class" = 0) AS common, count(*) FILTER (WHERE "class" = 1) AS rare, '
    'count(*) AS total, (count(*) FILTER (WHERE "class" = 0))::DOUBLE / greatest(count(*) FILTER '
    '(WHERE "class" = 1), 1) AS ratio FROM s GROUP BY stage')

# Test quotas: floor(n_c * n_test / n) per class, the rows still missing to the largest remainders.
SPLIT_QUOTAS_SQL = (
    f'WITH c AS (SELECT "class", count(*) AS n_c FROM ({CLEAN_FINITE_SQL}) GROUP BY "class"), '
    "t AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c)) AS n_test FROM c), "
    "f AS (SELECT c.*, n, n_test, floor(n_c * n_test / n) AS base, n_c * n_test / n - floor(n_c * n_test / n) AS frac "
    "FROM c, t), r AS (SELECT *, row_number() OVER (ORDER BY frac DESC, \"class\") AS pos, "
    "n_test - sum(base) OVER () AS left_over FROM f) "
    'SELECT "class", n_c, (base + CASE WHEN pos <= left_over THEN 1 ELSE 0 END)::BIGINT AS quota FROM r')

SPLIT_SUMMARY_SQL = (
    f"WITH q AS ({SPLIT_QUOTAS_SQL}), s AS (SELECT sum(n_c - quota) AS train_rows, "
    'sum(n_c - quota) FILTER (WHERE "class" = 1) AS train_rare, sum(n_c - quota) FILTER (WHERE "class" = 0) '
    'AS train_common, sum(quota) AS test_rows, sum(quota) FILTER (WHERE "class" = 1) AS test_rare FROM q) '
    "SELECT 'train' AS split, train_rows::BIGINT AS rows, coalesce(train_rare, 0)::BIGINT AS rare, "
    "coalesce(train_rare, 0) / train_rows AS rare_share FROM s UNION ALL "
    "SELECT 'test', test_rows::BIGINT, coalesce(test_rare, 0)::BIGINT, coalesce(test_rare, 0) / test_rows FROM s "
    "UNION ALL SELECT 'train_smote', (train_rows + greatest(0, coalesce(train_common, 0) - coalesce(train_rare, 0)))"
    "::BIGINT, (coalesce(train_rare, 0) + greatest(0, coalesce(train_common, 0) - coalesce(train_rare, 0)))::BIGINT, "
    "(coalesce(train_rare, 0) + greatest(0, coalesce(train_common, 0) - coalesce(train_rare, 0))) / "
    "(train_rows + greatest(0, coalesce(train_common, 0) - coalesce(train_rare, 0))) FROM s")


# Amount bands, in payment currency: a band holds amounts from its lower bound up to, not
# including, the next band's lower bound; the last band is open.
AMOUNT_BANDS = [0.0, 1.0, 10.0, 100.0, 1000.0]


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, fraud payments and fraud rate of the clean payments per amount band.

    Fraud concentrates on very small and on large amounts; this is the table behind that view.
    Bands follow ``AMOUNT_BANDS``; infinite amounts fall in the last band, and only class 0 and 1
    rows count.
    """
    df = clean(spark, data_dir).filter(F.col(schemas.LABEL).isin(0, 1))
    band = F.lit(0)
    for i, lower in enumerate(AMOUNT_BANDS[1:], start=1):
        band = F.when(F.col("amount") >= lower, F.lit(i)).otherwise(band)
    lows = F.array(*[F.lit(b) for b in AMOUNT_BANDS])
    highs = F.array(*[F.lit(b) for b in AMOUNT_BANDS[1:]], F.lit(None).cast("double"))
    counts = df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col(schemas.LABEL) == 1).alias("fraud"))
    return counts.select(
        F.col("band").cast("int"), F.element_at(lows, F.col("band") + 1).alias("lower"),
        F.element_at(highs, F.col("band") + 1).alias("upper"), "payments", "fraud",
        (F.col("fraud") / F.col("payments")).alias("fraud_rate"))


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: distinct payments, fraud payments, re-sent copies and first and last payment time.

    One card can hold a large share of all rows; the per-card aggregate combines map-side, so each
    task sends one partial row per card it saw, not the card's rows.
    """
    raw = read_table(spark, data_dir, "card_txn")
    per_payment = raw.groupBy("card_id", "txn_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col(schemas.LABEL) == 1).alias("_fraud"),
        F.min("time").alias("_time"))
    return per_payment.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("_fraud")).alias("fraud"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resent"),
        F.min("_time").alias("first_time"), F.max("_time").alias("last_time"))


FRAUD_RATE_BY_AMOUNT_BAND_SQL = (
    'WITH c AS (SELECT CASE WHEN amount >= 1000 THEN 4 WHEN amount >= 100 THEN 3 WHEN amount >= 10 THEN 2 '
    f'WHEN amount >= 1 THEN 1 ELSE 0 END AS band, "class" FROM ({CLEAN_PAYMENTS_SQL}) WHERE "class" IN (0, 1)) '
    "SELECT band::INTEGER AS band, [0.0, 1.0, 10.0, 100.0, 1000.0][band + 1] AS lower, "
    "[1.0, 10.0, 100.0, 1000.0, NULL][band + 1] AS upper, count(*) AS payments, "
    'count(*) FILTER (WHERE "class" = 1) AS fraud, (count(*) FILTER (WHERE "class" = 1))::DOUBLE / count(*) '
    "AS fraud_rate FROM c GROUP BY band")

CARD_ACTIVITY_SQL = (
    'WITH p AS (SELECT card_id, txn_id, count(*) AS copies, bool_or("class" = 1) AS fraud, min("time") AS t '
    "FROM card_txn GROUP BY card_id, txn_id) SELECT card_id, count(*) AS payments, "
    "count(*) FILTER (WHERE fraud) AS fraud, (sum(copies) - count(*))::BIGINT AS resent, "
    "min(t) AS first_time, max(t) AS last_time FROM p GROUP BY card_id")
