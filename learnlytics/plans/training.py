"""Training jobs: the grade regressor, the completion classifiers and the end-to-end runs.

Presets follow the project's networks: a 256-128-64 batch-normalised
regressor and classifier on the prepared 70/15/15 split, a 128-64-32
regressor on standardised targets over an 80/20 split, and 64-32 two-logit
classifiers trained with one full-batch step per epoch. Every fit writes its
per-epoch history, its best model (as ``models``/``model_weights`` tables)
and its metrics under a run folder in the shared folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import evaluate as ev
from learnlytics.operators import features as feat
from learnlytics.operators.encode import OrdinalEncoder
from learnlytics.operators.impute import fit_median, fit_mode
from learnlytics.operators.network import Network, feature_importance, load_networks, networks_to_tables, score
from learnlytics.operators.scale import Standardizer
from learnlytics.operators.split import holdout_split
from learnlytics.operators.train import FitCheckpoint, NetSpec, evaluate_shards, fit, from_network, make_shards, to_network
from learnlytics.plans.features import read_current
from learnlytics.plans.prepare import PreparationState, prepare, write_prepared
from learnlytics.schema import CATEGORICAL_COLUMNS, DATE_COLUMN, KEY, NUMERIC_COLUMNS, NUMERIC_FEATURES, SEED, TARGETS
from learnlytics.session import materialize, run_dir
from learnlytics.sources.tables import read_table

SHARDS_SETTING = "spark.learnlytics.trainingShards"

# Presets ---------------------------------------------------------------


def grade_regressor_spec(n_targets: int = 4) -> NetSpec:
    """256-128-64, ReLU, batch norm, dropout 0.3, L2 1e-3; best val_loss, patience 20; rate halves after 10 flat epochs."""
    return NetSpec(
        hidden_units=[256, 128, 64], dropout=[0.3, 0.3, 0.3], output="linear", n_outputs=n_targets,
        batchnorm=True, l2=1e-3, lr=1e-3, batch_size=64, epochs=70, init="he_normal", adam_eps=1e-7, seed=SEED,
        monitor="val_loss", monitor_mode="min", patience=20,
        plateau_metric="val_loss", plateau_patience=10, plateau_min_lr=1e-7,
    )


def completion_classifier_spec() -> NetSpec:
    """As the regressor with one sigmoid output, batches of 32; best val_auc, patience 30."""
    return NetSpec(
        hidden_units=[256, 128, 64], dropout=[0.3, 0.3, 0.3], output="sigmoid", n_outputs=1,
        batchnorm=True, l2=1e-3, lr=1e-3, batch_size=32, epochs=70, init="he_normal", adam_eps=1e-7, seed=SEED,
        monitor="val_auc", monitor_mode="max", patience=30,
        plateau_metric="val_loss", plateau_patience=10, plateau_min_lr=1e-7,
    )


def scaled_regressor_spec(n_targets: int = 5) -> NetSpec:
    """128-64-32, dropout 0/0.1/0, rate 5e-3, decay 1e-5, batches of 32, 100 epochs; halves on a flat training loss."""
    return NetSpec(
        hidden_units=[128, 64, 32], dropout=[0.0, 0.1, 0.0], output="linear", n_outputs=n_targets,
        weight_decay=1e-5, lr=5e-3, batch_size=32, epochs=100, seed=SEED,
        plateau_metric="loss", plateau_patience=5, plateau_relative=True, plateau_min_lr=0.0,
    )


def fullbatch_classifier_spec(hidden=(64, 32), dropout=(0.2, 0.0), epochs=150, lr=1e-3, weight_decay=1e-5) -> NetSpec:
    """Two logits, cross-entropy, one full-batch Adam step per epoch."""
    return NetSpec(
        hidden_units=list(hidden), dropout=list(dropout), output="softmax", n_outputs=2,
        weight_decay=weight_decay, lr=lr, batch_size=None, epochs=epochs, seed=SEED,
    )


# Helpers -----------------------------------------------------------------


def shards_of(df: DataFrame) -> DataFrame:
    """Training shards of ``df``, as many as ``spark.learnlytics.trainingShards`` says.

    When it is unset, they follow the number of rows. Mini-batch fits average
    their shards, so for them the number is part of the model; it never
    depends on the cluster.
    """
    given = df.sparkSession.conf.get(SHARDS_SETTING, None)
    return make_shards(df, KEY, int(given) if given else None)


def history_frame(spark: SparkSession, history: list) -> DataFrame:
    cols = ["epoch", "lr", "loss", "val_loss", "mae", "val_mae", "auc", "val_auc", "accuracy", "val_accuracy"]
    pdf = pd.DataFrame([{c: h.get(c) for c in cols} for h in history], columns=cols)
    schema = "epoch int, lr double, loss double, val_loss double, mae double, val_mae double, auc double, val_auc double, accuracy double, val_accuracy double"
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), schema)


def save_networks(spark: SparkSession, nets: list[Network], path: str) -> None:
    models, weights = networks_to_tables(spark, nets)
    models.write.mode("overwrite").parquet(f"{path}/models")
    weights.write.mode("overwrite").parquet(f"{path}/model_weights")


def load_saved(spark: SparkSession, path: str) -> list[Network]:
    return load_networks(spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/model_weights"))


def regression_test_metrics(scored: DataFrame, actual: DataFrame) -> DataFrame:
    """Join long scores to long actuals (``KEY, output, actual``) and compute per-target errors."""
    pairs = scored.join(actual, [KEY, "output"])
    ok = F.col("value").isNotNull() & F.col("actual").isNotNull()
    pairs = pairs.where(ok).select(
        F.col("output").alias("target"), "actual", F.col("value").alias("predicted"),
        (F.col("actual") - F.col("value")).alias("residual"),
    )
    return ev.regression_metrics(pairs, ["target"]).select("target", "mse", "rmse", "mae", "r2")


def long_actuals(df: DataFrame, targets) -> DataFrame:
    return df.select(KEY, F.inline(F.array(*[F.struct(F.lit(t).alias("output"), F.col(t).alias("actual")) for t in targets])))


@dataclass
class TrainedRun:
    out: str
    state: PreparationState | None
    network: Network
    final: Network
    history: DataFrame
    metrics: DataFrame
    result: object


# Grade regressor and completion classifier ----------------------------------------


def train_grade_regressor(spark: SparkSession, data_dir: str, out: str | None = None, prepared=None) -> TrainedRun:
    out = out or run_dir(spark, "grade_regressor")
    state, prep = prepared or prepare(read_current(spark, data_dir))
    data = prep.select(KEY, "split", "features", F.array(*[F.col(t) for t in TARGETS]).alias("target"))
    train = shards_of(data.where(F.col("split") == "train"))
    val = shards_of(data.where(F.col("split") == "validation"))
    spec = grade_regressor_spec(len(TARGETS))
    res = fit(spec, train, len(state.feature_order), validation=val, checkpoint=FitCheckpoint(spark, f"{out}/fit_state"))
    train.unpersist()
    val.unpersist()
    best = to_network(res.best_layers, spec, state.feature_order, TARGETS, 1, "grade_regressor_best", "regression")
    final = to_network(res.layers, spec, state.feature_order, TARGETS, 2, "grade_regressor_final", "regression")
    save_networks(spark, [best, final], f"{out}/model")
    history = history_frame(spark, res.history)
    history.write.mode("overwrite").parquet(f"{out}/history")
    test = prep.where(F.col("split") == "test")
    scored = score(test, [best], [KEY], features_col="features")
    metrics = materialize(regression_test_metrics(scored, long_actuals(test, TARGETS)))
    metrics.write.mode("overwrite").option("header", True).csv(f"{out}/metrics")
    return TrainedRun(out, state, best, final, history, metrics, res)


def train_grade_regressor_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Four-target grade regressor; test-split error per target."""
    return train_grade_regressor(spark, data_dir, out).metrics


def train_with_early_stopping_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Grade regressor fit with per-epoch validation, early stopping and rate halving; its selection summary."""
    run = train_grade_regressor(spark, data_dir, out)
    r = run.result
    row = (int(r.epochs_run), int(r.best_epoch), float(r.best_value), float(r.final_lr))
    return spark.createDataFrame([row], "epochs_run int, best_epoch int, best_val_loss double, final_lr double")


def train_completion_classifier(spark: SparkSession, data_dir: str, out: str | None = None, prepared=None) -> TrainedRun:
    out = out or run_dir(spark, "completion_classifier")
    state, prep = prepared or prepare(read_current(spark, data_dir))
    train_rows = prep.where(F.col("split") == "train")
    weights = ev.class_weights(train_rows, [], "label")
    weights.write.mode("overwrite").parquet(f"{out}/class_weights")
    data = prep.join(F.broadcast(weights), "label", "left").select(
        KEY, "split", "features", F.array(F.col("label").cast("double")).alias("target"),
        F.when(F.col("split") == "train", F.col("weight")).otherwise(F.lit(1.0)).alias("weight"),
    )
    train = shards_of(data.where(F.col("split") == "train"))
    val = shards_of(data.where(F.col("split") == "validation").drop("weight"))
    spec = completion_classifier_spec()
    res = fit(spec, train, len(state.feature_order), validation=val, checkpoint=FitCheckpoint(spark, f"{out}/fit_state"))
    train.unpersist()
    val.unpersist()
    best = to_network(res.best_layers, spec, state.feature_order, ["Completed"], 1, "completion_classifier_best", "classification", threshold=0.5)
    final = to_network(res.layers, spec, state.feature_order, ["Completed"], 2, "completion_classifier_final", "classification", threshold=0.5)
    save_networks(spark, [best, final], f"{out}/model")
    history = history_frame(spark, res.history)
    history.write.mode("overwrite").parquet(f"{out}/history")
    test = prep.where(F.col("split") == "test")
    scored = score(test, [best], [KEY], features_col="features").join(test.select(KEY, "label"), KEY)
    rows = scored.withColumn("predicted", ev.threshold("value")).withColumn("g", F.lit(1))
    counts = ev.confusion_counts(rows, ["g"])
    metrics = ev.binary_metrics(counts, ["g"]).join(ev.roc_auc(rows, ["g"], score="value"), "g")
    metrics = materialize(metrics.select("accuracy", "precision", "recall", "f1_score", "auc_roc"))
    metrics.write.mode("overwrite").option("header", True).csv(f"{out}/metrics")
    ev.confusion_matrix(counts, ["g"]).drop("g").write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    return TrainedRun(out, state, best, final, history, metrics, res)


def train_completion_classifier_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Class-weighted completion classifier; test accuracy, precision, recall, F1 and AUC."""
    return train_completion_classifier(spark, data_dir, out).metrics


# Fits on an 80/20 split ----------------------------------------------


CODED_COLUMNS = CATEGORICAL_COLUMNS + [DATE_COLUMN]


def coded_enrolments(spark: SparkSession, data_dir: str, with_label: bool, repair: bool = False) -> DataFrame:
    """Current enrolments with numbers median-filled and every text feature coded by rank.

    ``with_label`` keeps labelled rows only; ``repair`` first derives the label
    from the quiz score when the table has fewer than two classes.
    """
    current = materialize(read_current(spark, data_dir))
    filled = fit_median(current, NUMERIC_COLUMNS).transform(current)
    filled = fit_mode(filled, CODED_COLUMNS).transform(filled)
    filled = materialize(filled)
    coded = OrdinalEncoder.fit(filled, CODED_COLUMNS).transform(filled, key=KEY)
    if with_label:
        coded = feat.with_label(coded)
        coded = (feat.repair_label(coded) if repair else coded).where(F.col("label").isNotNull())
    return materialize(holdout_split(coded, KEY, 0.2, seed=SEED))


@dataclass
class ScaledRegressor:
    """A regressor on standardised inputs and targets, with the rows it was fitted and tested on."""

    network: Network
    scaler: Standardizer  # of the targets
    data: DataFrame
    metrics: DataFrame | None = None

    def compare(self, rows: DataFrame) -> DataFrame:
        """Actual and predicted value, in original units, per student of ``rows`` (from ``data``) and target."""
        targets = self.network.target_names
        back = [
            F.when(F.col("output") == t, F.col("value") * F.lit(self.scaler.stds[t] or 1.0) + F.lit(self.scaler.means[t]))
            for t in targets
        ]
        scored = score(rows, [self.network], [KEY], features_col="features").withColumn("value", F.coalesce(*back))
        pairs = scored.join(long_actuals(rows, targets), [KEY, "output"])
        return pairs.where("value is not null and actual is not null").select(
            KEY, F.col("output").alias("target"), "actual", F.col("value").alias("predicted"),
            (F.col("actual") - F.col("value")).alias("residual"),
        )


def train_scaled_regressor(spark: SparkSession, data_dir: str, out: str | None = None) -> ScaledRegressor:
    out = out or run_dir(spark, "scaled_regressor")
    targets = TARGETS + ["Assignments_Submitted"]
    features = [c for c in NUMERIC_FEATURES if c not in targets] + CODED_COLUMNS
    coded = coded_enrolments(spark, data_dir, with_label=False)
    train_rows = coded.where(F.col("split") == "train")
    fx = Standardizer.fit_expressions(train_rows, {c: F.col(c).cast("double") for c in features})
    ty = Standardizer.fit_expressions(train_rows, {c: F.col(c).cast("double") for c in targets})
    data = coded.select(
        KEY, "split",
        F.array(*[fx.scaled(c, F.col(c).cast("double")) for c in features]).alias("features"),
        F.array(*[ty.scaled(c, F.col(c).cast("double")) for c in targets]).alias("target"),
        *[F.col(t).cast("double") for t in targets],
    )
    spec = scaled_regressor_spec(len(targets))
    train = shards_of(data.where(F.col("split") == "train"))
    res = fit(spec, train, len(features), checkpoint=FitCheckpoint(spark, f"{out}/fit_state"))
    train.unpersist()
    net = to_network(res.layers, spec, features, targets, 1, "grade_regressor_scaled", "regression")
    save_networks(spark, [net], f"{out}/model")
    spark.createDataFrame(
        [("feature", c, fx.means[c], fx.stds[c]) for c in features] + [("target", c, ty.means[c], ty.stds[c]) for c in targets],
        "kind string, column string, mean double, std double",
    ).write.mode("overwrite").parquet(f"{out}/scaling")
    history_frame(spark, res.history).write.mode("overwrite").parquet(f"{out}/history")
    run = ScaledRegressor(net, ty, data)
    errors = ev.regression_metrics(run.compare(data.where(F.col("split") == "test")), ["target"])
    run.metrics = materialize(errors.select("target", "mse", "rmse", "mae", "r2"))
    run.metrics.write.mode("overwrite").option("header", True).csv(f"{out}/metrics")
    return run


def train_scaled_regressor_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Five-target regressor on standardised targets; test error in original units."""
    return train_scaled_regressor(spark, data_dir, out).metrics


def fullbatch_data(spark: SparkSession, data_dir: str, repair: bool = False):
    features = NUMERIC_FEATURES + CODED_COLUMNS
    coded = coded_enrolments(spark, data_dir, with_label=True, repair=repair)
    fx = Standardizer.fit_expressions(coded.where(F.col("split") == "train"), {c: F.col(c).cast("double") for c in features})
    data = coded.select(
        KEY, "split", "label",
        F.array(*[fx.scaled(c, F.col(c).cast("double")) for c in features]).alias("features"),
        F.array(F.col("label").cast("double")).alias("target"),
    )
    return features, data


def fullbatch_fit(spark, features, train, spec: NetSpec, out: str, initial=None, name="completion_classifier_final", model_id=1):
    """Fit on the shards ``train`` and write the network and its history."""
    res = fit(spec, train, len(features), initial=initial)
    net = to_network(res.layers, spec, features, ["Completed"], model_id, name, "classification")
    save_networks(spark, [net], f"{out}/{name}")
    history_frame(spark, res.history).write.mode("overwrite").parquet(f"{out}/{name}_history")
    return res, net


def test_logit_metrics(data: DataFrame, layers, spec: NetSpec) -> dict:
    test = shards_of(data.where(F.col("split") == "test"))
    metrics = evaluate_shards(test, layers, spec)
    test.unpersist()
    return metrics


def train_fullbatch_classifier(spark: SparkSession, data_dir: str, out: str | None = None):
    out = out or run_dir(spark, "fullbatch_classifier")
    features, data = fullbatch_data(spark, data_dir)
    data = materialize(data)
    spec = fullbatch_classifier_spec()
    train = shards_of(data.where(F.col("split") == "train"))
    res, net = fullbatch_fit(spark, features, train, spec, out)
    train.unpersist()
    m = test_logit_metrics(data, res.layers, spec)
    return spark.createDataFrame([(m["loss"], m["accuracy"])], "test_loss double, test_accuracy double"), res, net, data


def train_fullbatch_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-logit completion classifier, one full-batch update per epoch; test loss and accuracy."""
    return train_fullbatch_classifier(spark, data_dir)[0]


def continue_training_job(spark: SparkSession, data_dir: str, model_id: int = 7104) -> DataFrame:
    """Continue a registered two-logit classifier from its stored weights at rate 1e-4 for 100 full-batch epochs."""
    models = read_table(spark, data_dir, "models")
    (net,) = load_networks(models, read_table(spark, data_dir, "model_weights"), [model_id])
    current = read_current(spark, data_dir)
    filled = fit_median(current, net.feature_names).transform(current)
    filled = feat.with_label(filled).where(F.col("label").isNotNull())
    scale = [s if s else 1.0 for s in net.feature_scales]
    feats = F.array(*[(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(net.feature_names, net.feature_means, scale)])
    data = materialize(filled.select(KEY, feats.alias("features"), F.array(F.col("label").cast("double")).alias("target")))
    spec = fullbatch_classifier_spec(net.hidden_units, net.dropout, epochs=100, lr=1e-4, weight_decay=0.0)
    shards = shards_of(data)
    res = fit(spec, shards, len(net.feature_names), initial=from_network(net))
    shards.unpersist()
    new_id = (models.agg(F.max("model_id")).first()[0] or 0) + 1
    out = run_dir(spark, "continued_model")
    continued = to_network(res.layers, spec, net.feature_names, net.target_names, new_id, net.name + "_continued", "classification",
                           means=net.feature_means, scales=net.feature_scales)
    save_networks(spark, [continued], out)
    rows = [(h["epoch"], h["loss"], h["accuracy"]) for h in res.history]
    return spark.createDataFrame(rows, "epoch int, loss double, accuracy double")


def save_and_load_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every registered network, reload it and check it scores current enrolments exactly as before."""
    nets = load_networks(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"))
    path = run_dir(spark, "saved_models")
    save_networks(spark, nets, path)
    loaded = load_saved(spark, path)
    current = materialize(read_current(spark, data_dir))
    before = score(current, nets, [KEY]).withColumnRenamed("value", "before")
    after = score(current, loaded, [KEY]).withColumnRenamed("value", "after")
    both = before.join(after, [KEY, "model_id", "output"], "full")
    same = F.col("before").eqNullSafe(F.col("after"))
    return both.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scores"),
        F.count_if(~same).cast("bigint").alias("n_different"),
        F.max(F.abs(F.col("before") - F.col("after"))).alias("max_abs_difference"),
    )


# Comparison of classifier designs ------------------------------------------


@dataclass
class Design:
    """A classifier design and its training stages, each with a fresh optimizer."""

    name: str
    stages: list[NetSpec]


CLASSIFIER_DESIGNS = [
    Design("first", [fullbatch_classifier_spec(epochs=20, weight_decay=0.0), fullbatch_classifier_spec(epochs=100, lr=1e-4, weight_decay=0.0)]),
    Design("deep", [fullbatch_classifier_spec(hidden=(128, 64, 32), dropout=(0.3, 0.0, 0.0))]),
    Design("final", [fullbatch_classifier_spec()]),
]


def compare_designs(prepared: DataFrame, feature_names: list, designs: list[Design], out: str) -> DataFrame:
    """Train every design on the train rows of ``prepared`` and select the one that does best on its validation rows.

    The highest validation accuracy wins, then the lowest validation loss.
    Histories of all designs and the selected model are written under ``out``.
    """
    spark = prepared.sparkSession
    data = materialize(prepared.select(KEY, "split", "features", F.array(F.col("label").cast("double")).alias("target")))
    train, validation, test = (shards_of(data.where(F.col("split") == s)) for s in ("train", "validation", "test"))

    def train_design(design: Design):
        layers, history = None, []
        for spec in design.stages:
            found = fit(spec, train, len(feature_names), initial=layers)
            layers = found.layers
            history += [{**h, "epoch": h["epoch"] + len(history)} for h in found.history]
        history_frame(spark, history).write.mode("overwrite").parquet(f"{out}/history/design={design.name}")
        val, tested = (evaluate_shards(s, layers, design.stages[-1]) for s in (validation, test))
        return layers, (design.name, *(float(m[k]) for m in (val, tested) for k in ("loss", "accuracy")))

    # An epoch is a short job, so the designs train side by side to keep the executors busy.
    with ThreadPoolExecutor(len(designs)) as pool:
        fitted, rows = zip(*pool.map(train_design, designs))
    for shards in (train, validation, test):
        shards.unpersist()
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -rows[i][1]))
    name = f"completion_classifier_{designs[best].name}"
    net = to_network(fitted[best], designs[best].stages[-1], feature_names, ["Completed"], 1, name, "classification")
    save_networks(spark, [net], f"{out}/model")
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "design string, val_loss double, val_accuracy double, test_loss double, test_accuracy double, selected boolean",
    )


def compare_classifier_designs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three completion classifier designs trained on the same rows; the best on validation data is selected and stored."""
    state, prepared = prepare(read_current(spark, data_dir))
    return compare_designs(prepared, state.feature_order, CLASSIFIER_DESIGNS, out or run_dir(spark, "designs"))


# End-to-end runs ---------------------------------------------------------------


def train_both(spark: SparkSession, state: PreparationState, prepared: DataFrame, out: str) -> tuple[TrainedRun, TrainedRun]:
    """Train the grade regressor and the completion classifier side by side, as one alone leaves executors idle between rounds."""
    with ThreadPoolExecutor(2) as pool:
        jobs = {"regression": train_grade_regressor, "classification": train_completion_classifier}
        runs = [pool.submit(job, spark, "", f"{out}/{task}", prepared=(state, prepared)) for task, job in jobs.items()]
        return runs[0].result(), runs[1].result()


def run_experiment(spark: SparkSession, current: DataFrame, out: str | None = None) -> DataFrame:
    """Main run over current enrolment rows (one per student, from any source).

    Prepares and writes the splits, state and manifest; trains the grade
    regressor and the completion classifier; evaluates both on the test split;
    stores models, histories and metrics under ``out``. Returns the final
    report as ``(task, metric, value)`` rows.
    """
    out = out or run_dir(spark, "experiment")
    state, prep = prepare(current)
    write_prepared(state, prep, f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared/splits")
    reg, cls = train_both(spark, state, prepared, out)
    macro = ev.macro_average(reg.metrics.withColumn("g", F.lit(1)), ["g"])
    train_rows = prepared.where(F.col("split") == "train")
    ev.class_distribution(train_rows, [], "label").write.mode("overwrite").parquet(f"{out}/class_distribution")
    reg_rows = reg.metrics.select(
        F.lit("regression").alias("task"),
        F.inline(F.array(*[F.struct(F.concat(F.col("target"), F.lit(f".{m}")).alias("metric"), F.col(m).alias("value")) for m in ["mse", "rmse", "mae", "r2"]])),
    )
    macro_rows = macro.select(
        F.lit("regression").alias("task"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ["mean_r2", "mean_mae", "mean_rmse"]])),
    )
    cls_rows = cls.metrics.select(
        F.lit("classification").alias("task"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ["accuracy", "precision", "recall", "f1_score", "auc_roc"]])),
    )
    report = reg_rows.unionByName(macro_rows).unionByName(cls_rows)
    report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    return spark.read.schema("task string, metric string, value double").json(f"{out}/report")


def run_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main run over the current rows of the landed enrolment table (see ``run_experiment``)."""
    return run_experiment(spark, read_current(spark, data_dir))


def regression_workflow(spark: SparkSession, data_dir: str, out: str, students: DataFrame | None = None) -> DataFrame:
    """Train the five-target regressor and write its residual tables under ``out``.

    ``record_comparison`` there holds actual against predicted grades of the
    chosen ``students`` (a DataFrame of Student_ID), whatever their split; of
    all students when none are chosen.
    """
    run = train_scaled_regressor(spark, data_dir, out)
    chosen = run.data if students is None else run.data.join(students.select(KEY).distinct(), KEY, "left_semi")
    run.compare(chosen).write.mode("overwrite").parquet(f"{out}/record_comparison")
    pairs = materialize(run.compare(run.data.where(F.col("split") == "test")))
    pairs.write.mode("overwrite").parquet(f"{out}/residuals")
    ev.residual_range(pairs, ["target"]).write.mode("overwrite").parquet(f"{out}/residual_range")
    ev.residual_histogram(pairs, ["target"]).write.mode("overwrite").parquet(f"{out}/residual_histogram")
    ev.residual_density(pairs, ["target"]).write.mode("overwrite").parquet(f"{out}/residual_density")
    return run.metrics


def regression_workflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw enrolments to a five-target regressor: test errors returned, residuals and comparisons written."""
    return regression_workflow(spark, data_dir, run_dir(spark, "regression_workflow"))


def classification_workflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw enrolments to staged completion classifiers: the last one's report returned, the rest written."""
    return classification_workflow(spark, data_dir, run_dir(spark, "classification_workflow"))


def classification_workflow(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Train staged two-logit classifiers; write models, histories, confusion matrix, log loss and importance under ``out``.

    A table with one class only gets its label from the quiz score.
    """
    features, data = fullbatch_data(spark, data_dir, repair=True)
    data = materialize(data)
    train = shards_of(data.where(F.col("split") == "train"))
    first_spec = fullbatch_classifier_spec(epochs=20, weight_decay=0.0)
    first, _ = fullbatch_fit(spark, features, train, first_spec, out, name="completion_classifier", model_id=1)
    cont_spec = fullbatch_classifier_spec(epochs=100, lr=1e-4, weight_decay=0.0)
    fullbatch_fit(spark, features, train, cont_spec, out, initial=first.layers, name="completion_classifier_continued", model_id=2)
    deep_spec = fullbatch_classifier_spec(hidden=(128, 64, 32), dropout=(0.3, 0.0, 0.0), epochs=150)
    fullbatch_fit(spark, features, train, deep_spec, out, name="completion_classifier_deep", model_id=3)
    final_spec = fullbatch_classifier_spec()
    final, net = fullbatch_fit(spark, features, train, final_spec, out, name="completion_classifier_final", model_id=4)
    train.unpersist()
    test = data.where(F.col("split") == "test")
    scored = score(test, [net], [KEY], features_col="features").join(test.select(KEY, "label"), KEY)
    rows = scored.withColumn("predicted", ev.threshold("value")).withColumn("g", F.lit(1))
    ev.log_loss(rows, ["g"], score="value").drop("g").write.mode("overwrite").parquet(f"{out}/log_loss")
    counts = ev.confusion_counts(rows, ["g"])
    ev.confusion_matrix(counts, ["g"]).drop("g").write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    models, weights = networks_to_tables(spark, [net])
    feature_importance(models, weights).write.mode("overwrite").parquet(f"{out}/feature_importance")
    report = materialize(ev.classification_report(counts, ["g"]).drop("g"))
    report.write.mode("overwrite").parquet(f"{out}/classification_report")
    return report
