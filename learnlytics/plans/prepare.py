"""Preparation of current enrolments into model-ready rows.

Order of the main preparation: derived features, non-finite values to null,
median fill of numbers, mode fill of text (not of the label: rows whose
completion text maps to no label are left out), encoding plan, dummy and
ordinal encoding, completion label, roles, seeded 70/15/15 stratified split,
and standardisation fitted on the train split only. Every fitted piece is small
state (fill values, levels, the date anchor, scaler statistics, the feature
order) except the ordinal dictionaries, which stay tables.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import features as feat
from learnlytics.operators import profile
from learnlytics.operators.encode import DummyEncoder, OrdinalEncoder
from learnlytics.operators.impute import FillModel, approx_median_table, fit_median, fit_mode
from learnlytics.operators.roles import feature_columns
from learnlytics.operators.scale import Standardizer
from learnlytics.operators.split import holdout_split, stratified_split
from learnlytics.plans.features import read_current
from learnlytics.schema import (
    CATEGORICAL_COLUMNS,
    DATE_COLUMN,
    DERIVED_FEATURES,
    DOUBLE_COLUMNS,
    KEY,
    LABEL,
    MAX_ONEHOT_LEVELS,
    MODE_COLUMNS,
    NUMERIC_COLUMNS,
    NULL_TOKENS,
    NUMERIC_FEATURES,
    SEED,
    TARGETS,
)
from learnlytics.session import materialize, run_dir
from learnlytics.sources.tables import read_table, stored_state


@dataclass
class PreparationState:
    """Everything fitted by ``prepare`` that is needed to prepare new enrolments."""

    anchor: dt.date | None = None
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    dummy_levels: dict = field(default_factory=dict)
    ordinal_columns: list = field(default_factory=list)
    ordinal_dictionary: DataFrame | None = None
    scaler_means: dict = field(default_factory=dict)
    scaler_stds: dict = field(default_factory=dict)
    feature_order: list = field(default_factory=list)
    targets: list = field(default_factory=lambda: list(TARGETS))

    def to_json(self) -> str:
        return json.dumps(
            {
                "anchor": self.anchor.isoformat() if self.anchor else None,
                "medians": self.medians,
                "modes": self.modes,
                "dummy_levels": self.dummy_levels,
                "ordinal_columns": self.ordinal_columns,
                "scaler_means": self.scaler_means,
                "scaler_stds": self.scaler_stds,
                "feature_order": self.feature_order,
                "targets": self.targets,
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as JSON text and the ordinal dictionaries as Parquet under ``path``."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(
            f"{path}/state"
        )
        if self.ordinal_dictionary is not None:
            self.ordinal_dictionary.write.mode("overwrite").parquet(f"{path}/ordinal_dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreparationState:
        raw = json.loads(spark.read.text(f"{path}/state").first()[0])
        dictionary = spark.read.parquet(f"{path}/ordinal_dictionary") if raw["ordinal_columns"] else None
        return cls(
            anchor=dt.date.fromisoformat(raw["anchor"]) if raw["anchor"] else None,
            medians=raw["medians"],
            modes=raw["modes"],
            dummy_levels=raw["dummy_levels"],
            ordinal_columns=raw["ordinal_columns"],
            ordinal_dictionary=dictionary,
            scaler_means=raw["scaler_means"],
            scaler_stds=raw["scaler_stds"],
            feature_order=raw["feature_order"],
            targets=raw["targets"],
        )

    def rows(self) -> list[tuple[str, str, str]]:
        """``(item, column, value)`` rows describing the state."""
        out = [("anchor", DATE_COLUMN, self.anchor.isoformat() if self.anchor else None)]
        out += [("median", c, json.dumps(v)) for c, v in self.medians.items()]
        out += [("mode", c, json.dumps(v)) for c, v in self.modes.items()]
        out += [("dummy_levels", c, json.dumps(v)) for c, v in self.dummy_levels.items()]
        out += [("ordinal", c, None) for c in self.ordinal_columns]
        out += [("scaler", c, json.dumps([self.scaler_means[c], self.scaler_stds[c]])) for c in self.scaler_means]
        out += [("feature", str(i), c) for i, c in enumerate(self.feature_order)]
        return out

    # Applying the state -------------------------------------------------

    def impute_encode(self, current: DataFrame) -> DataFrame:
        """Derived features, fills, encodings and label: everything but scaling."""
        df = feat.with_derived_features(current, feat.DateAnchor(self.anchor))
        df = feat.null_non_finite(df, DOUBLE_COLUMNS)
        df = FillModel(self.medians, numeric=True).transform(df)
        df = FillModel(self.modes, numeric=False).transform(df)
        df = feat.with_label(df)
        if self.ordinal_columns:
            df = OrdinalEncoder(self.ordinal_dictionary, self.ordinal_columns).transform(df, key=KEY)
        return df

    def feature_expressions(self) -> dict:
        """Unscaled value of each model input, by name, in model order."""
        dummies = DummyEncoder(self.dummy_levels).dummy_columns()
        return {c: (dummies[c] if c in dummies else F.col(c)).cast("double") for c in self.feature_order}

    def assemble(self, df: DataFrame, extra=()) -> DataFrame:
        """Model rows: key, extra columns, ``features`` (scaled, in model order), targets, label.

        Dummy names can differ only in case or spaces, so inputs travel as one
        array and their names stay in ``feature_order``.
        """
        scaler = Standardizer(self.scaler_means, self.scaler_stds)
        named = self.feature_expressions()
        feats = F.array(*[scaler.scaled(c, x) for c, x in named.items()]).alias("features")
        return df.select(KEY, *extra, feats, *[F.col(t).cast("double") for t in self.targets], "label")


def _numeric_fill_columns() -> list[str]:
    return NUMERIC_COLUMNS + [c for c in DERIVED_FEATURES]


def fit_preparation(current: DataFrame, seed: int = SEED) -> tuple[PreparationState, DataFrame]:
    """Fit the preparation on ``current`` and return it with the split, unscaled rows."""
    state = PreparationState()
    features = feature_columns(current.columns)
    current = materialize(current.select(KEY, *features, *state.targets, LABEL))
    state.anchor = feat.DateAnchor.fit(feat.with_parsed_date(current)).anchor
    df = feat.with_derived_features(current, feat.DateAnchor(state.anchor))
    df = feat.null_non_finite(df, DOUBLE_COLUMNS)
    state.medians = fit_median(df, _numeric_fill_columns()).fills
    df = FillModel(state.medians, numeric=True).transform(df)
    state.modes = fit_mode(df, [c for c in features if c in MODE_COLUMNS]).fills
    df = FillModel(state.modes, numeric=False).transform(df)
    plan = {r["column"]: r["encoding"] for r in profile.encoding_plan(df, CATEGORICAL_COLUMNS, MAX_ONEHOT_LEVELS).collect()}
    onehot = [c for c in CATEGORICAL_COLUMNS if plan[c] == "onehot"]
    state.ordinal_columns = [c for c in CATEGORICAL_COLUMNS if plan[c] == "ordinal"]
    state.dummy_levels = DummyEncoder.fit(df, onehot).levels
    if state.ordinal_columns:
        state.ordinal_dictionary = materialize(OrdinalEncoder.fit(df, state.ordinal_columns).dictionary)
    inputs = [c for c in features if c != DATE_COLUMN and c not in onehot]
    state.feature_order = inputs + DERIVED_FEATURES + DummyEncoder(state.dummy_levels).names()
    encoded = feat.with_label(df)
    if state.ordinal_columns:
        encoded = OrdinalEncoder(state.ordinal_dictionary, state.ordinal_columns).transform(encoded, key=KEY)
    needed = [KEY, *inputs, *DERIVED_FEATURES, *onehot, *state.targets, "label"]
    encoded = materialize(encoded.where(F.col("label").isNotNull()).select(*needed))
    split = stratified_split(encoded, KEY, "label", seed=seed, written=True)
    train = split.where(F.col("split") == "train")
    scaler = Standardizer.fit_expressions(train, state.feature_expressions())
    state.scaler_means, state.scaler_stds = scaler.means, scaler.stds
    return state, split


def prepare(current: DataFrame, seed: int = SEED) -> tuple[PreparationState, DataFrame]:
    """Fit and apply the preparation: ``Student_ID, split, features..., targets..., label``."""
    state, split = fit_preparation(current, seed)
    return state, state.assemble(split, extra=["split"])


def prepare_enrolments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of the current enrolments, with their split."""
    return prepare(read_current(spark, data_dir))[1]


def write_prepared(state: PreparationState, prepared: DataFrame, path: str) -> None:
    """Write prepared rows partitioned by split, the fitted state and a manifest."""
    spark = prepared.sparkSession
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{path}/splits")
    state.save(spark, f"{path}/preparation")
    manifest(prepared, state).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def write_prepared_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared features and targets partitioned by split; return what was written."""
    state, prepared = prepare(read_current(spark, data_dir))
    path = run_dir(spark, "prepared")
    write_prepared(state, prepared, path)
    return spark.read.parquet(f"{path}/splits")


def manifest(prepared: DataFrame, state: PreparationState, seed: int = SEED) -> DataFrame:
    """One-row run manifest computed from the prepared rows' split column."""
    counts = prepared.agg(
        F.count_if(F.col("split") == "train").alias("train_size"),
        F.count_if(F.col("split") == "validation").alias("val_size"),
        F.count_if(F.col("split") == "test").alias("test_size"),
    )
    return counts.select(
        F.lit(len(state.feature_order)).cast("int").alias("n_features"),
        F.lit(len(state.targets)).cast("int").alias("n_regression_targets"),
        F.array(*[F.lit(t) for t in state.targets]).alias("regression_targets"),
        F.lit(LABEL).alias("classification_target"),
        F.col("train_size").cast("bigint").alias("train_size"),
        F.col("val_size").cast("bigint").alias("val_size"),
        F.col("test_size").cast("bigint").alias("test_size"),
        F.lit(seed).cast("int").alias("random_state"),
        F.current_timestamp().alias("created_at"),
    )


def write_run_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configuration of a preparation run, written as JSON beside the prepared data."""
    state, prepared = prepare(read_current(spark, data_dir))
    path = run_dir(spark, "prepared")
    write_prepared(state, prepared, path)
    return spark.read.schema(manifest(prepared, state).schema).json(f"{path}/manifest")


def save_preparation_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preparation, store it, reload it and describe what was reloaded."""
    state, _ = fit_preparation(read_current(spark, data_dir))
    path = run_dir(spark, "preparation")
    state.save(spark, path)
    loaded = PreparationState.load(spark, path)
    return spark.createDataFrame(loaded.rows(), "item string, column string, value string")


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input order: surviving inputs (ordinals in place), derived features, dummies."""
    state, _ = fit_preparation(read_current(spark, data_dir))
    kinds = {c: "ordinal" for c in state.ordinal_columns}
    kinds.update({c: "derived" for c in DERIVED_FEATURES})
    kinds.update({c: "dummy" for c in DummyEncoder(state.dummy_levels).names()})
    rows = [(i, c, kinds.get(c, "input")) for i, c in enumerate(state.feature_order)]
    return spark.createDataFrame(rows, "position int, feature string, kind string")


# Single-step jobs ---------------------------------------------------------


def median_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of current enrolments filled with exact medians."""
    current = materialize(read_current(spark, data_dir).select(KEY, *NUMERIC_COLUMNS))
    model = fit_median(current, NUMERIC_COLUMNS)
    return model.transform(current).select(KEY, *NUMERIC_COLUMNS)


MEDIAN_IMPUTE_SQL = (
    "WITH cur AS ("
    + "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY ingested_at DESC) AS rn"
    + " FROM enrolments) WHERE rn = 1), v AS (SELECT Student_ID, "
    + ", ".join(f"CASE WHEN isnan({c}::DOUBLE) OR isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM cur), m AS (SELECT "
    + ", ".join(f"median({c}) AS m_{c}" for c in NUMERIC_COLUMNS)
    + " FROM v) SELECT Student_ID, "
    + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in NUMERIC_COLUMNS)
    + " FROM v, m"
)


def approx_median_impute_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Approximate median fill value of each numeric column; the columns filled with them are written under ``out``."""
    current = materialize(read_current(spark, data_dir).select(KEY, *NUMERIC_COLUMNS))
    fills = materialize(approx_median_table(current, NUMERIC_COLUMNS))
    model = FillModel({r["column"]: r["fill"] for r in fills.collect()})
    model.transform(current).write.mode("overwrite").parquet(f"{out or run_dir(spark, 'approx_medians')}/filled")
    return fills


def mode_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of current enrolments filled with their modes."""
    current = materialize(read_current(spark, data_dir).select(KEY, *MODE_COLUMNS))
    model = fit_mode(current, MODE_COLUMNS)
    return model.transform(current).select(KEY, *MODE_COLUMNS)


MODE_IMPUTE_SQL = (
    "WITH cur AS ("
    + "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY ingested_at DESC) AS rn"
    + " FROM enrolments) WHERE rn = 1), v AS (SELECT Student_ID, "
    + ", ".join(f"CASE WHEN {c} IN ({{tokens}}) THEN NULL ELSE {c} END AS {c}" for c in MODE_COLUMNS)
    + " FROM cur), "
    + ", ".join(
        f"m_{c} AS (SELECT {c} AS mode_{c} FROM v WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, encode({c}) LIMIT 1)"
        for c in MODE_COLUMNS
    )
    + " SELECT Student_ID, "
    + ", ".join(f"coalesce({c}, (SELECT mode_{c} FROM m_{c})) AS {c}" for c in MODE_COLUMNS)
    + " FROM v"
).replace("{tokens}", ", ".join("'" + t + "'" for t in NULL_TOKENS))


def _plan(spark: SparkSession, data_dir: str) -> dict:
    enrol = read_table(spark, data_dir, "enrolments")
    return {r["column"]: r["encoding"] for r in profile.encoding_plan(enrol, CATEGORICAL_COLUMNS).collect()}


def _mode_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    current = materialize(read_current(spark, data_dir).select(KEY, *CATEGORICAL_COLUMNS))
    return fit_mode(current, CATEGORICAL_COLUMNS).transform(current)


def dummy_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummies of the one-hot columns (first sorted level dropped) as a map per student."""
    plan = _plan(spark, data_dir)
    filled = _mode_filled(spark, data_dir)
    enc = DummyEncoder.fit(filled, [c for c in CATEGORICAL_COLUMNS if plan[c] == "onehot"])
    return enc.transform_map(filled).select(KEY, "dummies")


def ordinal_encode_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Codes of the ordinal columns (rank in binary order) as a map per student.

    The dictionary is kept under ``out``; a later run with the same folder
    codes by it, and values that it lacks get null.
    """
    filled = _mode_filled(spark, data_dir)

    def fit() -> DataFrame:
        plan = _plan(spark, data_dir)
        return OrdinalEncoder.fit(filled, [c for c in CATEGORICAL_COLUMNS if plan[c] == "ordinal"]).dictionary

    path = f"{out or run_dir(spark, 'ordinal')}/dictionary"
    dictionary = stored_state(spark, path, "column string, value string, code int", fit)
    coded = {r["column"] for r in dictionary.select("column").distinct().collect()}
    enc = OrdinalEncoder(dictionary, [c for c in CATEGORICAL_COLUMNS if c in coded])
    return enc.transform_map(filled, key=KEY).select(KEY, "codes")


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve numeric features, median-filled and standardised."""
    current = materialize(read_current(spark, data_dir).select(KEY, *NUMERIC_FEATURES))
    filled = fit_median(current, NUMERIC_FEATURES).transform(current)
    return Standardizer.fit(filled, NUMERIC_FEATURES).transform(filled)


def standardize_targets_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The four regression targets, median-filled and standardised with their own statistics.

    The statistics are kept under ``out``; a later run with the same folder scales by them.
    """
    current = materialize(read_current(spark, data_dir).select(KEY, *TARGETS))
    filled = fit_median(current, TARGETS).transform(current)

    def fit() -> DataFrame:
        found = Standardizer.fit(filled, TARGETS)
        return spark.createDataFrame([(t, found.means[t], found.stds[t]) for t in TARGETS], schema)

    schema = "column string, mean double, std double"
    rows = stored_state(spark, f"{out or run_dir(spark, 'targets')}/scaling", schema, fit).collect()
    scaler = Standardizer({r["column"]: r["mean"] for r in rows}, {r["column"]: r["std"] for r in rows})
    return scaler.transform(filled, TARGETS)


def scaling_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std over all cells of the standardised numeric feature matrix."""
    from learnlytics.functions.missing import is_non_finite

    enrol = read_table(spark, data_dir, "enrolments").select(*NUMERIC_FEATURES)
    bad = [F.col(c).isNull() | is_non_finite(F.col(c).cast("double")) for c in NUMERIC_FEATURES]
    complete = materialize(enrol.where(~reduce(lambda a, b: a | b, bad)).select(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]))
    scaled = Standardizer.fit(complete, NUMERIC_FEATURES).transform(complete)
    cells = scaled.select(F.explode(F.array(*NUMERIC_FEATURES)).alias("z"))
    return cells.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.avg("z").alias("cell_mean"),
        F.stddev_pop("z").alias("cell_std"),
    )


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 split of labelled current enrolments, class shares kept."""
    labelled = feat.with_label(read_current(spark, data_dir)).where(F.col("label").isNotNull())
    return stratified_split(labelled.select(KEY, "label"), KEY, "label", seed=SEED)


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified 80/20 split of current enrolments."""
    return holdout_split(read_current(spark, data_dir).select(KEY), KEY, 0.2, seed=SEED)
