"""Newly landed enrolment records, prepared and scored with what current enrolments taught.

Nothing is fitted on the new records, so what a record gets doesn't depend on
the others that land with it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.missing import finite_or_null
from learnlytics.operators import features as feat
from learnlytics.operators import profile
from learnlytics.operators.current import dealt_by_key, latest_per_key
from learnlytics.operators.encode import DummyEncoder, OrdinalEncoder
from learnlytics.operators.evaluate import cross_entropy, threshold
from learnlytics.operators.features import with_label
from learnlytics.operators.impute import FillModel, fit_median, fit_mode, text_cells
from learnlytics.operators.joins import join_small
from learnlytics.operators.network import score_registered
from learnlytics.operators.scale import Standardizer
from learnlytics.plans.features import current_enrolments, read_current
from learnlytics.plans.ingest import ingest_enrolment_csv_job
from learnlytics.plans.prepare import PreparationState
from learnlytics.schema import (
    CATEGORICAL_COLUMNS,
    DATE_COLUMN,
    DERIVED_FEATURES,
    KEY,
    LABEL,
    MAX_ONEHOT_LEVELS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TARGETS,
)
from learnlytics.session import materialize, run_dir
from learnlytics.sources.tables import read_table

RECORD = ["file_name", "line_no"]


def fit_state(enrolments: DataFrame) -> PreparationState:
    """Date anchor, fill values, levels, codes and scaling of the current rows among ``enrolments``."""
    state = PreparationState(feature_order=NUMERIC_FEATURES + DERIVED_FEATURES)
    plan = {r["column"]: r["encoding"] for r in profile.encoding_plan(enrolments, CATEGORICAL_COLUMNS, MAX_ONEHOT_LEVELS).collect()}
    current = current_enrolments(dealt_by_key(enrolments, KEY))
    current = materialize(current.select(KEY, DATE_COLUMN, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS))
    state.anchor = feat.DateAnchor.fit(feat.with_parsed_date(current)).anchor
    derived = materialize(feat.with_derived_features(current, feat.DateAnchor(state.anchor)).select(*state.feature_order))
    medians = fit_median(derived, state.feature_order)
    scaler = Standardizer.fit(medians.transform(derived), state.feature_order)
    state.medians, state.scaler_means, state.scaler_stds = medians.fills, scaler.means, scaler.stds
    modes = fit_mode(current, CATEGORICAL_COLUMNS)
    filled = modes.transform(current)
    state.modes = modes.fills
    state.dummy_levels = DummyEncoder.fit(filled, [c for c in CATEGORICAL_COLUMNS if plan[c] == "onehot"]).levels
    state.ordinal_columns = [c for c in CATEGORICAL_COLUMNS if plan[c] == "ordinal"]
    if state.ordinal_columns:
        state.ordinal_dictionary = OrdinalEncoder.fit(filled, state.ordinal_columns).dictionary
    return state


def stored_state(spark: SparkSession, path: str, enrolments: DataFrame) -> PreparationState:
    """The state that an earlier run left at ``path``; without one, it is fitted and stored there."""
    try:
        return PreparationState.load(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    fit_state(enrolments).save(spark, path)
    return PreparationState.load(spark, path)


def prepare_records(records: DataFrame, state: PreparationState) -> DataFrame:
    """Model inputs of ``records`` by a fitted ``state``: scaled features, dummies and codes as maps.

    A level that the state doesn't know has no dummy set and a null code.
    """
    derived = feat.with_derived_features(records, feat.DateAnchor(state.anchor))
    filled = FillModel(state.modes, numeric=False).transform(FillModel(state.medians).transform(derived))
    scaler = Standardizer(state.scaler_means, state.scaler_stds)
    features = F.create_map(*[x for c in state.feature_order for x in (F.lit(c), scaler.scaled(c))])
    coded = [c for c in state.modes if c in state.ordinal_columns]
    rows = DummyEncoder(state.dummy_levels).transform_map(filled.withColumn("features", features))
    rows = rows.select(F.struct(*RECORD).alias("record"), KEY, "features", "dummies", *coded)
    rows = OrdinalEncoder(state.ordinal_dictionary, coded).transform_map(rows, key="record") if coded else rows.withColumn(
        "codes", F.create_map().cast("map<string,int>")
    )
    return rows.select("record.*", KEY, "features", "dummies", "codes")


def unseen_levels(records: DataFrame, state: PreparationState) -> DataFrame:
    """``(column, value, count)`` of the levels in ``records`` that ``state`` doesn't know."""
    levels = [(c, v) for c, values in state.dummy_levels.items() for v in values]
    known = records.sparkSession.createDataFrame(levels, "column string, value string")
    if state.ordinal_columns:
        known = known.union(state.ordinal_dictionary.select("column", "value"))
    found = text_cells(records, list(state.modes)).where("value is not null").groupBy("column", "value").count()
    return found.join(known, ["column", "value"], "left_anti")


def prepare_new_enrolments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed records as model inputs, by the state fitted on current enrolments.

    The state and the levels it doesn't know are written under ``out``; a later
    run with the same folder prepares by that state.
    """
    out = out or run_dir(spark, "arrivals")
    state = stored_state(spark, f"{out}/preparation", read_table(spark, data_dir, "enrolments"))
    records = ingest_enrolment_csv_job(spark, data_dir, out)
    unseen_levels(records, state).write.mode("overwrite").parquet(f"{out}/unseen_levels")
    return prepare_records(records, state)


def predict_new_enrolments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Forecasts of every registered network for every landed record; written under ``out``, partitioned by model.

    Gaps in a record take the medians of current enrolments.
    """
    out = out or run_dir(spark, "forecasts")
    models = read_table(spark, data_dir, "models")
    medians = fit_median(read_current(spark, data_dir), NUMERIC_COLUMNS)
    records = medians.transform(ingest_enrolment_csv_job(spark, data_dir, out))
    scored = score_registered(records, models, read_table(spark, data_dir, "model_weights"), [*RECORD, KEY])
    cuts = models.select("model_id", "task", F.coalesce("threshold", F.lit(0.5)).alias("cut"))
    above = F.when(F.col("task") == "classification", threshold("value", F.col("cut")))
    forecasts = join_small(scored, cuts, "model_id").withColumn("prediction", above).drop("task", "cut")
    forecasts.write.mode("overwrite").partitionBy("model_id").parquet(f"{out}/forecasts")
    return spark.read.schema(forecasts.schema).parquet(f"{out}/forecasts").select(
        *RECORD, KEY, "model_id", "output", "value", "prediction"
    )


def forecast_errors(forecasts: DataFrame, outcomes: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of stored ``forecasts`` against what is known of the students' outcomes by now.

    One row per model, output and month in which the records landed. ``known``
    counts the forecasts with a finite value and outcome; the errors are taken
    over these, those of a kind that doesn't suit the model's task are null.
    """
    latest = with_label(latest_per_key(outcomes.select(KEY, "ingested_at", *TARGETS, LABEL), KEY, "ingested_at"))
    sides = {**{t: F.col(t) for t in TARGETS}, LABEL: F.col("label").cast("double")}
    actual = F.coalesce(*(F.when(F.col("output") == name, side) for name, side in sides.items()))
    landed = F.regexp_extract("file_name", r"^landing/enrolments/(\d{4}/\d{2}/\d{2})/", 1)
    rows = join_small(forecasts, models.select("model_id", "task"), "model_id").join(latest, KEY, "left").select(
        "model_id",
        "output",
        F.trunc(F.try_to_date(landed, "yyyy/MM/dd"), "month").alias("month"),
        F.col("task") == "classification",
        finite_or_null("value").alias("value"),
        finite_or_null(actual).alias("actual"),
        "prediction",
    ).toDF("model_id", "output", "month", "classifies", "value", "actual", "prediction")
    known = F.col("value").isNotNull() & F.col("actual").isNotNull()
    error = F.when(known & ~F.col("classifies"), F.col("value") - F.col("actual"))
    judged = known & F.col("classifies")
    return rows.groupBy("model_id", "output", "month").agg(
        F.count("*").alias("forecasts"),
        F.count_if(known).alias("known"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.when(judged, (F.col("prediction") == F.col("actual")).cast("double"))).alias("accuracy"),
        F.avg(F.when(judged, cross_entropy("value", "actual"))).alias("log_loss"),
    )


def forecast_errors_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Errors of the forecasts that an earlier run stored under ``out``; without a folder, forecasts are made first."""
    if out is None:
        out = run_dir(spark, "forecasts")
        predict_new_enrolments_job(spark, data_dir, out)
    forecasts = spark.read.parquet(f"{out}/forecasts").withColumn("model_id", F.col("model_id").cast("long"))
    return forecast_errors(forecasts, read_table(spark, data_dir, "enrolment_outcomes"), read_table(spark, data_dir, "models"))
