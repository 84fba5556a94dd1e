"""Jobs for tables that a user brings along: text, boolean and number columns, and a label of any kind."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebalance import workspace
from rarebalance.operators import forest, inference
from rarebalance.operators.clean import clean_payments, drop_missing
from rarebalance.operators.metrics import model_metrics
from rarebalance.operators.mixed import column_kinds, fit_mixed, mixed_quality, sample_mixed
from rarebalance.operators.ordering import stratified_split
from rarebalance.operators.sampling import shuffle_positions
from rarebalance.operators.smote import smote_rows
from rarebalance.schemas import CLAIM_ID, CLAIM_LABEL, CLAIM_RARE
from rarebalance.sources.csv import write_csv
from rarebalance.sources.tables import read_table, require_columns


def clean_claims(spark: SparkSession, data_dir: str, label_col: str = CLAIM_LABEL) -> DataFrame:
    """Complete claims, one per distinct combination of all columns but the id, with its smallest id."""
    df = read_table(spark, data_dir, "claim")
    require_columns(df.columns, [label_col], "claim")
    return clean_payments(df, CLAIM_ID, [c for c in df.columns if c != CLAIM_ID])


def balance_mixed_table(spark: SparkSession, data_dir: str, label_col: str = CLAIM_LABEL, rare=CLAIM_RARE,
                        seed: int = 42, output: str | None = None) -> DataFrame:
    """All clean claims and as many synthetic rare ones as bring the rare label level with the others, shuffled.

    The synthetic rows and the balanced table are written as CSV under ``output``, and the number of
    rows of each label before and after as ``counts``.
    """
    claims = workspace.materialize(clean_claims(spark, data_dir, label_col), "clean-claims")
    is_rare = F.col(f"`{label_col}`").eqNullSafe(F.lit(rare))
    rows, found = claims.agg(F.count(F.lit(1)), F.count_if(is_rare)).first()
    need = max(0, rows - 2 * found)
    if need and not found:
        raise ValueError(f"no complete row has {label_col} = {rare!r}, so there is nothing to learn from")
    names = claims.columns
    table = claims.withColumn("_made", F.lit(None).cast("long"))
    root = output or workspace.output_path(spark, "balance_mixed_table", data_dir)
    synthetic = claims.limit(0)
    if need:
        categorical, numerical = column_kinds(claims.schema, [CLAIM_ID, label_col])
        model = fit_mixed(claims.where(is_rare), categorical, numerical, CLAIM_ID, seed)
        made = (sample_mixed(spark, model, need, seed, "_made").withColumn(CLAIM_ID, F.lit(None).cast("long"))
                .withColumn(label_col, F.lit(rare).cast(claims.schema[label_col].dataType)))
        made = workspace.materialize(made.select(*names, "_made"), "synthetic-claims")
        synthetic, table = made.drop("_made"), table.unionByName(made)
    write_csv(synthetic.drop(CLAIM_ID), f"{root}/synthetic")
    balanced = workspace.materialize(shuffle_positions(table, [CLAIM_ID, "_made"], seed).select("position", *names), "balanced-claims")
    write_csv(balanced, f"{root}/balanced")
    stages = claims.withColumn("stage", F.lit("before")).unionByName(balanced.drop("position").withColumn("stage", F.lit("after")))
    stages.groupBy("stage", label_col).count().write.mode("overwrite").parquet(f"{root}/counts")
    return balanced


def mixed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each delivered batch of claims resembles the real suspect ones, categories included."""
    real = clean_claims(spark, data_dir).where(F.col(CLAIM_LABEL) == CLAIM_RARE)
    categorical, numerical = column_kinds(real.schema, [CLAIM_ID, CLAIM_LABEL])
    return mixed_quality(workspace.materialize(real, "suspect-claims"), read_table(spark, data_dir, "claim_generated"),
                         categorical, numerical, ["batch_id"])


def infer_csv_types(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Type and missing cells of each column of an uploaded text table, which is written with these types."""
    table = read_table(spark, data_dir, "claim_upload")
    found = inference.infer_types(table, [c for c in table.columns if c != "line_no"])
    typed = inference.apply_types(table, {name: kind for name, (kind, _) in found.items()})
    typed.write.mode("overwrite").parquet(output or workspace.output_path(spark, "infer_csv_types", data_dir))
    return spark.createDataFrame([(name, *rest) for name, rest in found.items()], "column_name string, data_type string, missing long")


def compare_given_synthetic(spark: SparkSession, data_dir: str, with_synthetic: bool = True, label_col: str = CLAIM_LABEL,
                            rare=CLAIM_RARE, seed: int = 42, output: str | None = None, parallelism: int = 3) -> DataFrame:
    """Forests on original, SMOTE-augmented and, if there is one, synthetic-augmented training rows.

    All arms share one split and are scored on its test rows. The synthetic arm takes the delivered
    claims without a missing cell as rare rows. Predictions of every arm are written to ``output``.
    """
    claims = clean_claims(spark, data_dir, label_col)
    categorical, numerical = column_kinds(claims.schema, [CLAIM_ID, label_col])
    features = [*categorical, *numerical]
    rows = claims.select(CLAIM_ID, *features, F.col(f"`{label_col}`").eqNullSafe(F.lit(rare)).cast("int").alias("_rare"))
    rows = workspace.materialize(stratified_split(rows, "_rare", CLAIM_ID, 0.2, seed), "claim-split")
    train, test = (rows.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    common, few = train.agg(F.count_if(F.col("_rare") == 0), F.count_if(F.col("_rare") == 1)).first()

    def smote_arm() -> DataFrame:
        if common <= few:
            return train
        return train.unionByName(smote_rows(train, common - few, numerical, "_rare", CLAIM_ID, seed=seed, rare_count=few, nominal=categorical))

    def synthetic_arm() -> DataFrame:
        given = drop_missing(read_table(spark, data_dir, "claim_generated").select(*features))
        return train.unionByName(given.withColumn("_rare", F.lit(1)), allowMissingColumns=True)

    arms = {"original": lambda: train, "smote": smote_arm} | ({"synthetic": synthetic_arm} if with_synthetic else {})
    path = output or workspace.output_path(spark, "compare_given_synthetic_predictions", data_dir)

    def fit(item) -> tuple[str, int]:
        name, build = item
        arm = workspace.materialize(build(), f"claims-{name}")
        coded = Pipeline(stages=[StringIndexer(inputCol=c, outputCol=f"_code_{c}", handleInvalid="keep") for c in categorical])
        as_text = lambda df: df.select(CLAIM_ID, "_rare", *numerical, *[F.col(f"`{c}`").cast("string").alias(c) for c in categorical])
        coder = coded.fit(as_text(arm))
        columns = [*numerical, *(f"_code_{c}" for c in categorical)]
        bins = max([32, *(len(stage.labels) + 1 for stage in coder.stages)])
        model = forest.train_forest(coder.transform(as_text(arm)), columns, "_rare", max_bins=bins, seed=seed)
        scored = forest.predict(model, coder.transform(as_text(test)), columns, keep=(CLAIM_ID, "_rare"))
        scored.write.mode("overwrite").parquet(f"{path}/model={name}")
        return name, arm.count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        sizes = list(pool.map(fit, arms.items()))
    scored = spark.read.option("basePath", path).parquet(*[f"{path}/model={name}" for name in arms])
    metrics = model_metrics(scored.select("model", F.col("_rare").alias("label"), F.col("probability").alias("score")))
    return metrics.join(spark.createDataFrame(sizes, "model string, train_rows long"), "model").select(
        "model", "train_rows", F.col("n").alias("test_rows"), (F.col("tp") + F.col("fn")).alias("test_rare"),
        "accuracy", "precision", "recall", "f1", "roc_auc")
