"""Declared layouts of the payment tables and the column groups the operators work on."""

from __future__ import annotations

from pyspark.sql import types as T

# Anonymised components v1 ... v28, in stored order.
COMPONENTS = [f"v{i}" for i in range(1, 29)]

# Features of a payment, in stored order: time, v1-v28, amount.
FEATURES = ["time", *COMPONENTS, "amount"]

LABEL = "class"

# Columns that define a payment's content; two rows equal on all of these are the same payment.
DATA_COLUMNS = [*FEATURES, LABEL]

# Columns a payments table must have before any cleaning starts.
REQUIRED = ["time", "amount", LABEL]

# Features profiled and compared by default.
PROFILE_FEATURES = ["amount", "time", "v1", "v2", "v3", "v4", "v5"]
COMPARE_FEATURES = ["amount", "v1", "v2", "v3", "v4", "v5"]

CARD_TXN = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

TXN_EXPORT_RAW = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in FEATURES],
        T.StructField("target", T.StringType()),
    ]
)

GENERATED_TXN = T.StructType(
    [
        T.StructField("gen_row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField(LABEL, T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

FEATURE_CATALOG = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("sdtype", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("profile_default", T.BooleanType()),
        T.StructField("compare_default", T.BooleanType()),
    ]
)

# Insurance claims: text, boolean and number columns beside a text label.
CLAIM_ID, CLAIM_LABEL, CLAIM_RARE = "claim_id", "outcome", "suspect"

DECLARED = {
    "card_txn": CARD_TXN,
    "txn_export_raw": TXN_EXPORT_RAW,
    "generated_txn": GENERATED_TXN,
    "model_scores": MODEL_SCORES,
    "feature_catalog": FEATURE_CATALOG,
}

# Columns that identify or position rows and are never features.
ID_COLUMNS = ["txn_id", "card_id", "gen_row_id", "batch_id", "record_no", "score_id"]
POSITION_COLUMNS = ["row_no", "position"]
