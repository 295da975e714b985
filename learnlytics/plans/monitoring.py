"""Jobs that watch models in use: thresholds, fairness between groups, input drift and the balance of splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.missing import finite_or_null, text_or_null
from learnlytics.operators import evaluate as ev
from learnlytics.operators import features as feat
from learnlytics.operators.impute import fit_mode
from learnlytics.operators.joins import join_small
from learnlytics.operators.prefix import running_totals
from learnlytics.operators.split import stratified_split
from learnlytics.plans.features import CURRENT_SQL, read_current
from learnlytics.schema import CATEGORICAL_COLUMNS, KEY, NULL_TOKENS, NUMERIC_COLUMNS, SEED
from learnlytics.session import materialize
from learnlytics.sources.tables import read_table

SPLITS = ["train", "validation", "test"]


def model_scores(spark: SparkSession, data_dir: str, splits: list[str]) -> DataFrame:
    """Usable completion scores of some splits with the ``model_id`` of their run; runs without a log are left out."""
    scores = read_table(spark, data_dir, "completion_scores").where(F.col("split").isin(splits))
    scores = scores.where(F.col("label").isNotNull() & F.col("probability").isNotNull() & ~F.isnan("probability"))
    runs = read_table(spark, data_dir, "training_epochs").groupBy("run_id").agg(F.max("model_id").alias("model_id"))
    return join_small(scores.select("run_id", KEY, "split", "label", "probability"), runs, "run_id")


_MODEL_SCORES_SQL = """
SELECT model_id, Student_ID, split, label, probability
FROM completion_scores JOIN (SELECT DISTINCT run_id, model_id FROM training_epochs) USING (run_id)
WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
"""


def best_thresholds(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """``threshold`` with the highest F1 of ``rows`` per group, and that F1 as ``best_f1``.

    Candidates are 0, 0.5 and every score. Among equals 0.5 wins, else the
    smallest. Rows are first counted per score, so a group's size doesn't
    matter; positives and negatives above each score are running totals.
    """
    counts = ev.score_counts(rows, group_cols)
    fixed = F.explode(F.array(F.lit(0.0), F.lit(0.5))).alias("score")
    fixed = rows.select(*group_cols).distinct().select(*group_cols, fixed, F.lit(0).alias("pos"), F.lit(0).alias("neg"))
    counts = counts.unionByName(fixed).groupBy(*group_cols, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    counts = materialize(counts)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("positives"))
    above = running_totals(
        counts, group_cols, ["score"], ["pos", "neg"], descending=True, inclusive=False, prefix="above_", written=True
    )
    f1 = _f1(F.col("above_pos"), F.col("above_neg"), F.col("positives"))
    rank = F.struct(f1.alias("f1"), (F.col("score") == 0.5).alias("usual"), -F.col("score"), "score")
    best = join_small(above, totals, group_cols).groupBy(*group_cols).agg(F.max(rank).alias("best"))
    return best.select(*group_cols, F.col("best.score").alias("threshold"), F.col("best.f1").alias("best_f1"))


def _f1(hits, false_alarms, positives):
    """F1 from true and false positives and all positives; 0 without any."""
    return F.coalesce(F.try_divide(2.0 * hits, (hits + false_alarms + positives).cast("double")), F.lit(0.0))


def tune_decision_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completion classifier's best threshold on validation scores, and its test F1 there and at 0.5."""
    rows = materialize(model_scores(spark, data_dir, ["validation", "test"]))
    best = materialize(best_thresholds(rows.where("split = 'validation'"), ["model_id"]))
    test = join_small(rows.where("split = 'test'"), best, "model_id")

    def f1_at(cut) -> F.Column:
        above, positive = F.col("probability") > cut, F.col("label") == 1
        return _f1(F.count_if(above & positive), F.count_if(above & ~positive), F.count_if(positive))

    tested = test.groupBy("model_id").agg(
        f1_at(F.col("threshold")).alias("test_f1"), f1_at(F.lit(0.5)).alias("default_test_f1")
    )
    return best.join(tested, "model_id", "left").select(
        "model_id", "threshold", F.col("best_f1").alias("validation_f1"), "test_f1", "default_test_f1"
    )


TUNE_DECISION_THRESHOLD_SQL = f"""
WITH s AS ({_MODEL_SCORES_SQL}),
c AS (SELECT model_id, probability AS t FROM s WHERE split = 'validation'
      UNION SELECT model_id, unnest([0.0::DOUBLE, 0.5::DOUBLE]) FROM s WHERE split = 'validation'),
f AS (SELECT c.model_id, t, s.split,
        coalesce(2.0 * count_if(label = 1 AND probability > t) / nullif(count_if(probability > t) + count_if(label = 1), 0), 0) AS f1
      FROM c JOIN s ON c.model_id = s.model_id GROUP BY ALL),
b AS (SELECT * FROM f WHERE split = 'validation'
      QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, t <> 0.5, t) = 1)
SELECT b.model_id, b.t AS threshold, b.f1 AS validation_f1, x.f1 AS test_f1, d.f1 AS default_test_f1
FROM b LEFT JOIN f x ON x.model_id = b.model_id AND x.t = b.t AND x.split = 'test'
LEFT JOIN f d ON d.model_id = b.model_id AND d.t = 0.5 AND d.split = 'test'
"""


def metrics_by_student_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of each model's classifiers per value of every student and course category.

    Missing values form one group with a null ``level``. Scores are counted per
    group and distinct probability before anything is shuffled by group.
    """
    group = ["model_id", "column", "level"]
    # The empty text stands for a missing value in the exports, so no real level can equal it.
    levels = [F.struct(F.lit(c).alias("column"), F.coalesce(text_or_null(c), F.lit("")).alias("level")) for c in CATEGORICAL_COLUMNS]
    scored = model_scores(spark, data_dir, ["test"]).join(read_current(spark, data_dir), KEY)
    rows = scored.select("model_id", "label", "probability", F.inline(F.array(*levels)))
    counts = materialize(ev.score_counts(rows, group))
    above = F.col("score") > 0.5

    def total(name: str, where) -> F.Column:
        return F.sum(F.when(where, F.col(name)).otherwise(0))

    confusion = materialize(
        counts.groupBy(*group).agg(
            total("neg", ~above).alias("tn"), total("neg", above).alias("fp"),
            total("pos", ~above).alias("fn"), total("pos", above).alias("tp"),
        )
    )
    n = F.expr("tn + fp + fn + tp")
    rates = confusion.select(
        *group, n.alias("n"), (F.expr("fn + tp") / n).alias("actual_rate"), (F.expr("fp + tp") / n).alias("predicted_rate")
    )
    found = rates.join(ev.binary_metrics(confusion, group), group).join(ev.auc_from_counts(counts, group), group)
    level = F.when(F.col("level") != "", F.col("level")).alias("level")
    return found.select(
        "model_id", "column", level, "n", "actual_rate", "predicted_rate",
        "accuracy", "precision", "recall", "f1_score", "auc_roc",
    )


_TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)
_LEVELS_SQL = ", ".join(
    f"{{'column': '{c}', 'level': CASE WHEN {c} NOT IN ({_TOKENS_SQL}) THEN {c} END}}" for c in CATEGORICAL_COLUMNS
)

METRICS_BY_STUDENT_GROUP_SQL = f"""
WITH g AS (SELECT model_id, label, probability, unnest([{_LEVELS_SQL}], recursive := true)
           FROM ({_MODEL_SCORES_SQL}) JOIN ({CURRENT_SQL}) USING (Student_ID) WHERE split = 'test'),
k AS (SELECT model_id, "column", level, probability, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM g GROUP BY ALL),
a AS (SELECT *, sum(pos) OVER (PARTITION BY model_id, "column", level ORDER BY probability DESC) - pos AS higher FROM k),
c AS (SELECT model_id, "column", level, sum(pos) AS p, sum(neg) AS q, p + q AS n, sum(neg * (higher + pos / 2)) AS good,
        coalesce(sum(pos) FILTER (probability > 0.5), 0) AS tp, coalesce(sum(neg) FILTER (probability > 0.5), 0) AS fp
      FROM a GROUP BY ALL)
SELECT model_id, "column", level, n::BIGINT AS n, p / n AS actual_rate, (tp + fp) / n AS predicted_rate,
  (tp + q - fp) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(p, 0), 0) AS recall,
  coalesce(2 * tp / nullif(p + tp + fp, 0), 0) AS f1_score, good / nullif(p * q, 0) AS auc_roc
FROM c
"""


def feature_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network, input and landing month: how far values lie from those the network was standardised on.

    ``shift`` and ``spread`` are the month's mean and deviation in units of the
    stored scale. All inputs are summed up per month in one aggregate, which
    then meets the networks.
    """
    current = read_current(spark, data_dir)
    landed = F.convert_timezone(None, F.lit("UTC"), F.col("ingested_at"))
    month = F.trunc(landed.cast("date"), "month").alias("month")
    values = current.select(month, *[finite_or_null(F.col(c).cast("double")).alias(c) for c in NUMERIC_COLUMNS])
    months = values.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.struct(F.count(c).alias("present"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c)
            for c in NUMERIC_COLUMNS
        ],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("seen")) for c in NUMERIC_COLUMNS])
    months = months.select("month", "n", F.inline(cells))
    stored = F.inline(F.arrays_zip(*[F.col(f"feature_{c}").alias(c) for c in ("names", "means", "scales")]))
    inputs = read_table(spark, data_dir, "models").select("model_id", stored.alias("feature", "stored_mean", "scale"))
    scale = F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    return inputs.join(months, "feature").select(
        "model_id", "feature", "month", "n",
        (1 - F.col("seen.present") / F.col("n")).alias("missing_rate"),
        ((F.col("seen.mean") - F.col("stored_mean")) / scale).alias("shift"),
        (F.col("seen.std") / scale).alias("spread"),
    )


_FINITE_SQL = ", ".join(
    f"{{'feature': '{c}', 'x': CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END}}" for c in NUMERIC_COLUMNS
)

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH v AS (SELECT date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month, unnest([{_FINITE_SQL}], recursive := true)
           FROM ({CURRENT_SQL})),
s AS (SELECT feature, month, count(*) AS n, count(x) AS present, avg(x) AS mean, stddev_pop(x) AS std FROM v GROUP BY ALL),
m AS (SELECT model_id, unnest(feature_names) AS feature, unnest(feature_means) AS stored, unnest(feature_scales) AS scale FROM models)
SELECT model_id, feature, month, n::BIGINT AS n, 1 - present / n AS missing_rate,
  (mean - stored) / CASE WHEN scale = 0 THEN 1 ELSE scale END AS shift, std / CASE WHEN scale = 0 THEN 1 ELSE scale END AS spread
FROM m JOIN s USING (feature)
"""


def split_balance(rows: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """Share of every level of ``columns`` per split and class, empty combinations included.

    One aggregate by level counts all splits and classes at once.
    """
    classes = rows.groupBy(label).agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS]).collect()
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])
    long = rows.select("split", label, F.inline(cells))
    cases = [(c, s, f"n_{i}_{s}") for i, c in enumerate(classes) for s in SPLITS]
    if not cases:
        return long.selectExpr(
            "split", label, "column", "level", "0L as rows", "0L as class_rows", "0D as share", "0D as overall_share"
        )
    counted = long.groupBy("column", "level").agg(
        *[F.count_if((F.col("split") == s) & (F.col(label) == c[label])).alias(n) for c, s, n in cases]
    )

    def balance(i: int, row, split: str, name: str) -> F.Column:
        everywhere = sum(F.col(f"n_{i}_{s}") for s in SPLITS)
        return F.struct(
            F.lit(split).alias("split"), F.lit(row[label]).alias(label), F.col(name).alias("rows"),
            F.lit(row[split]).cast("bigint").alias("class_rows"),
            F.try_divide(F.col(name), F.lit(row[split])).alias("share"),
            (everywhere / F.lit(sum(row[s] for s in SPLITS))).alias("overall_share"),
        )

    found = [balance(classes.index(c), c, s, n) for c, s, n in cases]
    return counted.select("column", "level", F.inline(F.array(*found))).select(
        "split", label, "column", "level", "rows", "class_rows", "share", "overall_share"
    )


def explain_split_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's levels per split and class, to see whether the stratified split keeps category mixes."""
    current = materialize(feat.with_label(read_current(spark, data_dir)).select(KEY, "label", *CATEGORICAL_COLUMNS))
    filled = fit_mode(current, CATEGORICAL_COLUMNS).transform(current)
    split = stratified_split(filled.where("label is not null"), KEY, "label", seed=SEED)
    return split_balance(materialize(split), CATEGORICAL_COLUMNS)
