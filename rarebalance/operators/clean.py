"""Cleaning: missing values, repeated rows, number coercion and label casting.

The order matters and is fixed: drop incomplete rows, drop repeated rows,
coerce to numbers, fill what is still missing with 0, and cast the label. Each step is a narrow
projection or filter except deduplication, which is one hash aggregate with map-side combining,
so a payment re-sent very many times is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebalance import schemas
from rarebalance.functions.numbers import MISSING_TOKENS, finite, parse_number, truncate_to_int


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is NULL, or NaN for a double column."""
    cols = list(columns) if columns is not None else df.columns
    conds = []
    for name in cols:
        c = _q(name)
        conds.append(c.isNotNull() & ~F.isnan(c) if _is_fractional(df, name) else c.isNotNull())
    return _all(conds)


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a double column, among ``columns`` (default: all).

    Infinities are values. Repeated rows are kept.
    """
    return df.filter(complete(df, columns))


def drop_duplicates(df: DataFrame, data_columns: Sequence[str] = schemas.DATA_COLUMNS,
                    id_col: str = "txn_id") -> DataFrame:
    """Keep one row per distinct combination of ``data_columns``: the one with the smallest id.

    NULL equals NULL and NaN equals NaN for this purpose. The other columns of the kept row come
    with it. ``min_by`` keeps the aggregation buffer fixed-width, so Spark can hash-aggregate with
    map-side combining instead of sorting.
    """
    others = [c for c in df.columns if c not in data_columns and c != id_col]
    aggs = [F.min(_q(id_col)).alias(id_col)]
    aggs += [F.min_by(_q(c), _q(id_col)).alias(c) for c in others]
    return df.groupBy(*[_q(c) for c in data_columns]).agg(*aggs).select(*[_q(c) for c in df.columns])


def fill_missing(df: DataFrame, features: Sequence[str] = schemas.FEATURES,
                 label_col: str = schemas.LABEL) -> DataFrame:
    """Replace NULL and NaN features with 0.0 and a NULL label with 0; infinities stay."""
    out = []
    for name in df.columns:
        c = _q(name)
        if name in features:
            c = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(name)
        elif name == label_col:
            c = F.coalesce(c, F.lit(0).cast(df.schema[name].dataType)).alias(name)
        out.append(c)
    return df.select(out)


def clean_payments(df: DataFrame, id_col: str = "txn_id",
                   data_columns: Sequence[str] = schemas.DATA_COLUMNS) -> DataFrame:
    """The cleaned payments: complete rows only, one per distinct data row, smallest id kept.

    Returns ``id_col`` followed by the data columns; other columns such as card or arrival time are
    dropped. The result has no NULL or NaN, no two rows equal in all data columns, and cleaning it
    again returns the same rows.
    """
    kept = df.filter(complete(df, data_columns))
    return (kept.groupBy(*[_q(c) for c in data_columns])
            .agg(F.min(_q(id_col)).alias(id_col))
            .select(_q(id_col), *[_q(c) for c in data_columns]))


def with_finite_features(df: DataFrame, features: Sequence[str] = schemas.FEATURES) -> DataFrame:
    """Rows whose features are all finite (no NULL, NaN or infinity)."""
    return df.filter(_all([finite(_q(c)) for c in features]))


def split_by_class(df: DataFrame, label_col: str = schemas.LABEL,
                   common=0, rare=1) -> DataFrame:
    """Tag class-``common`` rows 'common' and class-``rare`` rows 'rare'; other labels are left out."""
    label = _q(label_col)
    side = F.when(label == F.lit(common), F.lit("common")).when(label == F.lit(rare), F.lit("rare"))
    return df.withColumn("side", side).filter(F.col("side").isNotNull())


def minority_vs_rest(df: DataFrame, target_col: str = schemas.LABEL, minority=1) -> DataFrame:
    """Tag each row 'minority' where the target equals ``minority`` and 'rest' everywhere else.

    NULL targets and any other value count as 'rest'; every row is returned once.
    """
    is_minority = _q(target_col).eqNullSafe(F.lit(minority))
    return df.withColumn("group", F.when(is_minority, F.lit("minority")).otherwise(F.lit("rest")))


def shared_features(first: T.StructType, second: T.StructType, label_col: str = schemas.LABEL,
                    exclude: Sequence[str] = (*schemas.ID_COLUMNS, *schemas.POSITION_COLUMNS)
                    ) -> list[str]:
    """Numeric columns present in both schemas, in the first one's order, without label, ids and positions."""
    second_names = {f.name for f in second.fields}
    skip = {label_col, *exclude}
    return [f.name for f in first.fields
            if f.name in second_names and f.name not in skip
            and isinstance(f.dataType, T.NumericType)]


def finite_values(df: DataFrame, features: Sequence[str] = schemas.FEATURES,
                  keys: Sequence[str] = ("txn_id", schemas.LABEL)) -> DataFrame:
    """One row per input row and feature with a finite value: keys, feature name and value."""
    long = df.unpivot([_q(k) for k in keys], [_q(c) for c in features], "feature", "value")
    return long.filter(finite(F.col("value")))


# ---------------------------------------------------------------------------------------------
# Raw text exports: every value is text and the label may carry another name.


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as doubles with the strict decimal grammar; failures become NULL."""
    targets = set(columns)
    return df.select([parse_number(_q(c)).alias(c) if c in targets else _q(c) for c in df.columns])


def cast_label(c: Column) -> Column:
    """Text label to int: parse as a number, NULL or unparseable counting 0, then truncate toward zero."""
    return F.coalesce(truncate_to_int(F.coalesce(parse_number(c), F.lit(0.0))), F.lit(0))


def label_column_of(df: DataFrame, declared: str | None, key_col: str | None = None) -> str:
    """The declared label column when present, else the last column."""
    if declared and declared in df.columns:
        return declared
    candidates = [c for c in df.columns if c != key_col]
    return candidates[-1]


def normalize_export(df: DataFrame, key_col: str = "record_no", target_col: str | None = "target",
                     label_col: str = schemas.LABEL) -> DataFrame:
    """Normalise a raw export: every value parsed as a number with failures 0, label renamed and cast.

    No row is dropped. The label is the declared target column, or the last column without one.
    """
    target = label_column_of(df, target_col, key_col)
    out = []
    for name in df.columns:
        if name == key_col:
            out.append(_q(name))
        elif name == target:
            out.append(cast_label(_q(name)).alias(label_col))
        else:
            out.append(F.coalesce(parse_number(_q(name)), F.lit(0.0)).alias(name))
    return df.select(out)


def preprocess_raw(df: DataFrame, key_col: str = "record_no", target_col: str = "target",
                   label_col: str = schemas.LABEL) -> DataFrame:
    """Clean a raw text export in a fixed order.

    1. Drop a record when any data cell is NULL or exactly a CSV reader's missing token.
    2. Keep one record per distinct text tuple of the data columns, the one with the smallest key.
    3. Parse numbers, failures becoming 0.
    4. Rename the label to ``label_col`` and truncate it toward zero to an int.

    Records that become equal only after parsing both stay: deduplication compares the text as landed.
    """
    data = [c for c in df.columns if c != key_col]
    present = _all([_q(c).isNotNull() & ~_q(c).isin(MISSING_TOKENS) for c in data])
    kept = df.filter(present)
    distinct = (kept.groupBy(*[_q(c) for c in data])
                .agg(F.min(_q(key_col)).alias(key_col))
                .select(_q(key_col), *[_q(c) for c in data]))
    return normalize_export(distinct, key_col, target_col, label_col)
