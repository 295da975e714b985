"""Evaluation jobs over stored scores: grade predictions and completion scores.

Runs are evaluated together: every metric is grouped by ``run_id``. Test-split
filters are plain predicates, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.missing import finite_or_null
from learnlytics.operators import evaluate as ev
from learnlytics.schema import TARGETS
from learnlytics.session import run_dir
from learnlytics.sources.tables import read_table

RUN = ["run_id"]


def grade_pairs(spark: SparkSession, data_dir: str, split: str | None = "test") -> DataFrame:
    df = read_table(spark, data_dir, "grade_predictions")
    if split is not None:
        df = df.where(F.col("split") == split)
    return ev.regression_pairs(df, TARGETS, keep=["run_id", "Student_ID"])


def test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split completion scores with a label and a probability, and their 0.5 prediction."""
    df = read_table(spark, data_dir, "completion_scores")
    df = df.where((F.col("split") == "test") & F.col("label").isNotNull() & F.col("probability").isNotNull())
    return df.withColumn("predicted", ev.threshold("probability"))


# Regression ---------------------------------------------------------------


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R-squared per run and target on the test split."""
    return ev.regression_metrics(grade_pairs(spark, data_dir), ["run_id", "target"])


def _pairs_sql(where: str = "split = 'test'") -> str:
    parts = []
    for t in TARGETS:
        parts.append(
            f"SELECT run_id, Student_ID, '{t}' AS target, {t} AS actual, {t}_pred AS predicted, {t} - {t}_pred AS residual "
            f"FROM grade_predictions WHERE {where} AND {t} IS NOT NULL AND {t}_pred IS NOT NULL "
            f"AND isfinite({t}) AND isfinite({t}_pred)"
        )
    return " UNION ALL ".join(parts)


REGRESSION_METRICS_SQL = f"""
WITH p AS ({_pairs_sql()}),
a AS (SELECT run_id, target, count(*) AS n, avg(residual * residual) AS mse, avg(abs(residual)) AS mae,
             sum(residual * residual) AS ss_res, var_pop(actual) * count(*) AS ss_tot FROM p GROUP BY 1, 2)
SELECT run_id, target, n::BIGINT AS n, mse, sqrt(mse) AS rmse, mae,
  CASE WHEN ss_tot > 0 THEN 1 - ss_res / ss_tot WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM a
"""


def macro_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted means of R-squared, MAE and RMSE over targets per run."""
    return ev.macro_average(regression_metrics_job(spark, data_dir), RUN)


MACRO_AVERAGE_SQL = f"""
SELECT run_id, count(*)::INTEGER AS n_targets, avg(r2) AS mean_r2, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse
FROM ({REGRESSION_METRICS_SQL}) GROUP BY 1
"""


def residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual per scored test student and target."""
    return grade_pairs(spark, data_dir).select("run_id", "Student_ID", "target", "actual", "predicted", "residual")


RESIDUALS_SQL = _pairs_sql()


def residual_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and range of residuals and actuals per run and target."""
    return ev.residual_range(grade_pairs(spark, data_dir), ["run_id", "target"])


RESIDUAL_RANGE_SQL = f"""
SELECT run_id, target, count(*)::BIGINT AS n, min(residual) AS min_residual, max(residual) AS max_residual,
       min(actual) AS min_actual, max(actual) AS max_actual
FROM ({_pairs_sql()}) GROUP BY 1, 2
"""


def residual_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-width residual histogram per run and target, empty bins included."""
    return ev.residual_histogram(grade_pairs(spark, data_dir), ["run_id", "target"])


def residual_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of residuals on a 200-point grid per run and target."""
    return ev.residual_density(grade_pairs(spark, data_dir), ["run_id", "target"])


def approx_residual_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5/25/50/75/95% residual quantiles per run and target."""
    return ev.approx_quantiles(grade_pairs(spark, data_dir), ["run_id", "target"], "residual", [0.05, 0.25, 0.5, 0.75, 0.95])


def inverse_scale_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions standardised with train statistics and returned to original units."""
    gp = read_table(spark, data_dir, "grade_predictions")
    actuals = F.array(*[F.struct(F.lit(t).alias("target"), finite_or_null(t).alias("actual")) for t in TARGETS])
    train = gp.where(F.col("split") == "train").select("run_id", F.inline(actuals)).where("actual is not null")
    stats = train.groupBy("run_id", "target").agg(F.avg("actual").alias("m"), F.stddev_pop("actual").alias("s"))
    cells = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t + "_pred").alias("pred")) for t in TARGETS])
    long = gp.select("run_id", "Student_ID", F.inline(cells))
    from learnlytics.operators.joins import join_small

    joined = join_small(long, stats, ["run_id", "target"], "left")
    pred = F.when(F.col("pred").isNotNull() & ~F.isnan("pred"), F.col("pred"))
    m = F.coalesce(F.col("m"), F.lit(0.0))
    s = F.col("s")
    z = F.when(s.isNull() | (s == 0), pred - m).otherwise((pred - m) / s)
    back = z * F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s) + m
    return joined.select("run_id", "Student_ID", "target", z.alias("z"), back.alias("pred_original"))


def compare_records_job(spark: SparkSession, data_dir: str, ids: DataFrame | list | None = None) -> DataFrame:
    """Predicted against actual grades per target for chosen students.

    ``ids`` is a list or a one-column DataFrame of Student_ID values, matched
    exactly by a left-semi join, so any number of students can be chosen.
    By default every student scored on the test split is chosen.
    """
    gp = read_table(spark, data_dir, "grade_predictions")
    if ids is None:
        ids = gp.where(F.col("split") == "test").select("Student_ID").distinct()
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "Student_ID string")
    chosen = gp.join(ids.select("Student_ID"), "Student_ID", "left_semi")
    cells = F.array(
        *[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), F.col(t + "_pred").alias("predicted")) for t in TARGETS]
    )
    long = chosen.select("run_id", "Student_ID", "split", F.inline(cells))
    ok = F.col("actual").isNotNull() & F.col("predicted").isNotNull() & ~F.isnan("actual") & ~F.isnan("predicted")
    return long.withColumn("error", F.when(ok, F.col("actual") - F.col("predicted")))


# Classification ------------------------------------------------------------


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per run on the test split, empty cells as zero."""
    return ev.confusion_matrix(ev.confusion_counts(test_scores(spark, data_dir), RUN), RUN)


_TEST_SQL = "SELECT *, (probability > 0.5)::INTEGER AS predicted FROM completion_scores WHERE split = 'test' AND label IS NOT NULL AND probability IS NOT NULL"

_COUNTS_SQL = f"""SELECT run_id, count_if(label = 0 AND predicted = 0) AS tn, count_if(label = 0 AND predicted = 1) AS fp,
  count_if(label = 1 AND predicted = 0) AS fn, count_if(label = 1 AND predicted = 1) AS tp FROM ({_TEST_SQL}) GROUP BY 1"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS_SQL})
SELECT run_id, 0 AS actual, 0 AS predicted, tn::BIGINT AS count FROM c UNION ALL
SELECT run_id, 0, 1, fp::BIGINT FROM c UNION ALL
SELECT run_id, 1, 0, fn::BIGINT FROM c UNION ALL
SELECT run_id, 1, 1, tp::BIGINT FROM c
"""


def binary_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 per run on the test split."""
    return ev.binary_metrics(ev.confusion_counts(test_scores(spark, data_dir), RUN), RUN)


BINARY_METRICS_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
m AS (SELECT run_id, tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT run_id, (tp + tn) / (tp + tn + fp + fn) AS accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1_score
FROM m
"""


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages, per run."""
    return ev.classification_report(ev.confusion_counts(test_scores(spark, data_dir), RUN), RUN)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test AUC per run; ties count half."""
    return ev.roc_auc(test_scores(spark, data_dir), RUN)


ROC_AUC_SQL = f"""
WITH t AS ({_TEST_SQL}),
pairs AS (
  SELECT p.run_id, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS good
  FROM t p JOIN t n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0 GROUP BY 1
),
c AS (SELECT run_id, count_if(label = 1) AS P, count_if(label = 0) AS N FROM t GROUP BY 1)
SELECT c.run_id, CASE WHEN P > 0 AND N > 0 THEN good / (P * N) END AS auc_roc FROM c LEFT JOIN pairs USING (run_id)
"""


def approx_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC per run from binned scores, for very large score tables."""
    return ev.approx_roc_auc(test_scores(spark, data_dir), RUN)


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run on the test split, collinear intermediate points dropped."""
    return ev.roc_curve(test_scores(spark, data_dir), RUN)


def binned_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time AUC over 200 fixed thresholds per run."""
    return ev.binned_auc(test_scores(spark, data_dir), RUN)


def log_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of test probabilities per run."""
    return ev.log_loss(test_scores(spark, data_dir), RUN)


LOG_LOSS_SQL = f"""
SELECT run_id, count(*)::BIGINT AS n,
  avg(CASE WHEN label = 1 THEN -ln(least(greatest(probability, 1e-7), 1 - 1e-7))
           ELSE -ln(1 - least(greatest(probability, 1e-7), 1 - 1e-7)) END) AS log_loss
FROM ({_TEST_SQL}) GROUP BY 1
"""


def log_loss_from_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy from two-class logits per run on the test split."""
    df = read_table(spark, data_dir, "completion_scores").where((F.col("split") == "test") & F.col("label").isNotNull())
    return ev.log_loss_from_logits(df, RUN)


def _train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "completion_scores")
    return df.where((F.col("split") == "train") & F.col("label").isNotNull())


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class in each run's training split."""
    return ev.class_distribution(_train_labels(spark, data_dir), RUN)


CLASS_DISTRIBUTION_SQL = """
SELECT run_id, label, count(*)::BIGINT AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS pct
FROM completion_scores WHERE split = 'train' AND label IS NOT NULL GROUP BY 1, 2
"""


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights per run from its training split."""
    return ev.class_weights(_train_labels(spark, data_dir), RUN)


CLASS_WEIGHTS_SQL = """
SELECT run_id, label,
  sum(count(*)) OVER (PARTITION BY run_id) / (count(*) OVER (PARTITION BY run_id) * count(*)) AS weight
FROM completion_scores WHERE split = 'train' AND label IS NOT NULL GROUP BY 1, 2
"""


def split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per split for every scored classification run."""
    return ev.share_by(read_table(spark, data_dir, "completion_scores"), RUN, "split", "rows")


SPLIT_SUMMARY_SQL = """
SELECT run_id, split, count(*)::BIGINT AS rows, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS pct
FROM completion_scores GROUP BY 1, 2
"""


def threshold_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 predictions from class-1 probabilities with a strict 0.5 threshold."""
    df = read_table(spark, data_dir, "completion_scores")
    return df.select("run_id", "Student_ID", "probability", ev.threshold("probability").alias("prediction"))


THRESHOLD_SCORES_SQL = """
SELECT run_id, Student_ID, probability, (probability > 0.5)::INTEGER AS prediction FROM completion_scores
"""


def argmax_logits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class as the position of the largest logit, the first on ties."""
    df = read_table(spark, data_dir, "completion_scores")
    return df.select("run_id", "Student_ID", "logits", ev.argmax("logits").alias("predicted_class"))


# Leaderboards ---------------------------------------------------------------


def run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_id, model_id`` from the training log (one model per run)."""
    return read_table(spark, data_dir, "training_epochs").groupBy("run_id").agg(F.max("model_id").alias("model_id"))


def regression_leaderboard(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    metrics = regression_metrics_job(spark, data_dir)
    macro = ev.macro_average(metrics, RUN)
    board = macro.join(run_models(spark, data_dir), "run_id", "left")
    from pyspark.sql import Window

    w = Window.partitionBy("model_id").orderBy(F.col("mean_r2").desc(), F.col("run_id").asc())
    board = board.select("run_id", "model_id", "mean_r2", "mean_rmse", F.row_number().over(w).cast("int").alias("rank"))
    return metrics, board


def regression_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression runs ranked within their model by mean test R-squared; metrics published."""
    metrics, board = regression_leaderboard(spark, data_dir)
    out = run_dir(spark, "regression_leaderboard")
    metrics.write.mode("overwrite").option("header", True).csv(f"{out}/metrics_csv")
    board.write.mode("overwrite").json(f"{out}/leaderboard_json")
    return board


def classification_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = test_scores(spark, data_dir)
    metrics = ev.binary_metrics(ev.confusion_counts(scores, RUN), RUN)
    auc = ev.roc_auc(scores, RUN)
    board = metrics.join(auc, "run_id", "left").join(run_models(spark, data_dir), "run_id", "left")
    from pyspark.sql import Window

    w = Window.partitionBy("model_id").orderBy(F.col("auc_roc").desc_nulls_last(), F.col("run_id").asc())
    return board.select(
        "run_id", "model_id", "auc_roc", "accuracy", "f1_score", F.row_number().over(w).cast("int").alias("rank")
    )


def classification_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification runs ranked within their model by exact test AUC; metrics published."""
    board = classification_leaderboard(spark, data_dir)
    out = run_dir(spark, "classification_leaderboard")
    board.write.mode("overwrite").option("header", True).csv(f"{out}/metrics_csv")
    board.write.mode("overwrite").json(f"{out}/metrics_json")
    return board


# Calibration --------------------------------------------------------------------


def calibration_table(rows: DataFrame, group_cols, bins: int = 10) -> DataFrame:
    """Predicted against observed class-1 rate per probability bin (bin = floor(p * bins), 1.0 in the last)."""
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )


def calibration_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classification run, test-split probability deciles against observed completion rates."""
    return calibration_table(test_scores(spark, data_dir), RUN)


CALIBRATION_TABLE_SQL = f"""
SELECT run_id, least(floor(probability * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS n,
       avg(probability) AS mean_probability, avg(label::DOUBLE) AS observed_rate
FROM ({_TEST_SQL}) GROUP BY 1, 2
"""
