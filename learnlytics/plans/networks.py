"""Jobs that apply, evaluate and inspect the registered networks."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.missing import is_non_finite
from learnlytics.operators import evaluate as ev
from learnlytics.operators import features as feat
from learnlytics.operators.network import feature_importance, score_registered
from learnlytics.plans.features import read_current
from learnlytics.schema import KEY, TARGETS
from learnlytics.session import materialize, run_dir
from learnlytics.sources.tables import read_table


def scores(spark: SparkSession, data_dir: str, task: str | None = None) -> DataFrame:
    """Current enrolments under every registered network, or those of one task."""
    models = read_table(spark, data_dir, "models")
    if task is not None:
        models = models.where(F.col("task") == task)
    scored = score_registered(read_current(spark, data_dir), models, read_table(spark, data_dir, "model_weights"), [KEY])
    return scored.select("model_id", KEY, "output", "value")


#: Networks whose scores a task writes at the same time. With more, it sorts its rows by network.
OPEN_FILES = 16


@contextmanager
def open_files(spark: SparkSession, n: int):
    """Let a task that writes a partitioned table keep ``n`` files open, instead of sorting all its rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, n)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def score_stored_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current enrolment scored by every registered network; written partitioned by model."""
    out = run_dir(spark, "scores")
    with open_files(spark, OPEN_FILES):
        scores(spark, data_dir).write.mode("overwrite").partitionBy("model_id").parquet(out)
    return spark.read.parquet(out).select(F.col("model_id").cast("bigint"), KEY, "output", "value")


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most important inputs of each registered network."""
    return feature_importance(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"))


def evaluate_stored_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered classifier measured against the completion label of current enrolments."""
    labels = feat.with_label(read_current(spark, data_dir)).select(KEY, "label")
    rows = (
        scores(spark, data_dir, task="classification")
        .join(labels, KEY)
        .where(F.col("label").isNotNull() & F.col("value").isNotNull())
        .withColumn("predicted", ev.threshold("value"))
    )
    rows = materialize(rows.select("model_id", "label", "value", "predicted"))
    counts = ev.confusion_counts(rows, ["model_id"])
    metrics = ev.binary_metrics(counts, ["model_id"]).join(
        counts.select("model_id", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("n")),
        "model_id",
    )
    auc = ev.roc_auc(rows, ["model_id"], score="value")
    return metrics.join(auc, "model_id", "left").select(
        "model_id", "n", "accuracy", "precision", "recall", "f1_score", "auc_roc"
    )


def evaluate_stored_regressor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered regressor's error per target against current enrolments."""
    current = read_current(spark, data_dir)
    actual = current.select(
        KEY, F.inline(F.array(*[F.struct(F.lit(t).alias("output"), F.col(t).alias("actual")) for t in TARGETS]))
    )
    pairs = scores(spark, data_dir, task="regression").join(actual, [KEY, "output"])
    ok = F.col("value").isNotNull() & F.col("actual").isNotNull() & ~is_non_finite("value") & ~is_non_finite("actual")
    pairs = pairs.where(ok).select(
        "model_id",
        F.col("output").alias("target"),
        "actual",
        F.col("value").alias("predicted"),
        (F.col("actual") - F.col("value")).alias("residual"),
    )
    return ev.regression_metrics(pairs, ["model_id", "target"])
