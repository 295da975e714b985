"""Streaming jobs over landed enrolments, scores and training logs.

Each stream function takes a streaming DataFrame and folder paths and runs
until everything available is processed; started again with the same
checkpoint folder it resumes where it stopped. Keyed state (seen versions,
counts, per-run epochs) lives in Spark's state store, checkpointed with the
query. Each job takes a folder ``out`` for its table and checkpoint: called
again with the same one, it processes only what has arrived since.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from learnlytics.operators import evaluate as ev
from learnlytics.operators.current import read_upserted, upsert
from learnlytics.operators.network import load_networks, score
from learnlytics.schema import KEY
from learnlytics.session import run_dir
from learnlytics.sources.csv_lines import accepted_records, parse_lines, quarantined_lines
from learnlytics.sources.tables import read_table
from learnlytics.streaming.core import (
    BATCH,
    batch_writer,
    latest_by_batch,
    read_batches,
    run_to_end,
    source_schema,
    table_stream,
)

# CSV lines -> typed records -----------------------------------------------------


def ingest_lines_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse arriving lines; accepted records and quarantined lines go to their own tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        accepted_records(parsed).write.mode("overwrite").parquet(f"{out}/records/{BATCH}={batch_id}")
        quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/{BATCH}={batch_id}")
        parsed.unpersist()

    run_to_end(lines, checkpoint, write, name=None)


def stream_ingest_enrolment_csv_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed records from streamed export lines; exactly the batch ingest's rows at the end."""
    out = out or run_dir(spark, "stream_ingest")
    schema = source_schema(spark, data_dir, "enrolment_lines")
    ingest_lines_stream(table_stream(spark, data_dir, "enrolment_lines", schema), out, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/records").drop(BATCH)


# Current enrolments ------------------------------------------------------------------


def current_enrolments_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Merge every batch into the current table at ``out``; ``read_upserted`` gives one row per student."""
    run_to_end(stream, checkpoint, lambda batch, batch_id: upsert(batch, out, KEY, "ingested_at", batch_id))


def stream_current_enrolments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current enrolment table kept up to date from the streamed landing rows."""
    out = out or run_dir(spark, "stream_current")
    schema = source_schema(spark, data_dir, "enrolments")
    current_enrolments_stream(table_stream(spark, data_dir, "enrolments", schema), f"{out}/table", f"{out}/_checkpoint")
    return read_upserted(spark, f"{out}/table", KEY, "ingested_at")


# Daily enrolments per course --------------------------------------------------------


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def distinct_versions(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Each (student, landing time) version once.

    Without a horizon every seen version stays in state, so a re-delivery
    arriving at any time is still recognised. With a horizon such as
    ``"90 days"``, state older than the newest landing time minus the horizon
    is dropped, which bounds state for re-deliveries known to arrive within it.
    """
    if redelivery_horizon is None:
        return stream.dropDuplicates([KEY, "ingested_at"])
    return stream.withWatermark("ingested_at", redelivery_horizon).dropDuplicatesWithinWatermark([KEY, "ingested_at"])


def course_daily_stream(stream: DataFrame, out: str, checkpoint: str, redelivery_horizon: str | None = None) -> None:
    """Count distinct (student, landing time) versions per course and landing day."""
    counts = (
        distinct_versions(stream, redelivery_horizon)
        .groupBy("Course_ID", utc_day("ingested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("enrolments"))
    )
    run_to_end(counts, checkpoint, batch_writer(out), output_mode="update")


def stream_course_daily_enrolments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running enrolment counts per course and landing day, re-deliveries counted once."""
    out = out or run_dir(spark, "stream_daily")
    schema = source_schema(spark, data_dir, "enrolments")
    stream = table_stream(spark, data_dir, "enrolments", schema).select(KEY, "Course_ID", "ingested_at")
    course_daily_stream(stream, f"{out}/table", f"{out}/_checkpoint")
    latest = latest_by_batch(read_batches(spark, f"{out}/table"), ["Course_ID", "day"])
    return latest.select("Course_ID", "day", F.col("enrolments").cast("bigint"))


# Scoring arriving rows ---------------------------------------------------------------


def score_stream(stream: DataFrame, net, out: str, checkpoint: str, redelivery_horizon: str | None = None) -> None:
    """Score each distinct (student, landing time) once with ``net``."""
    versions = distinct_versions(stream, redelivery_horizon)
    scored = score(versions, [net], [KEY, "ingested_at"])
    threshold = net.threshold if net.threshold is not None else 0.5
    rows = scored.select(
        KEY, "ingested_at", F.col("value").alias("probability"), ev.threshold("value", threshold).alias("prediction")
    )
    run_to_end(rows, checkpoint, batch_writer(out), output_mode="append")


def stream_score_enrolments_job(spark: SparkSession, data_dir: str, model_id: int = 7102, out: str | None = None) -> DataFrame:
    """Completion probability and 0/1 prediction for each arriving enrolment version."""
    (net,) = load_networks(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_weights"), [model_id])
    out = out or run_dir(spark, "stream_scores")
    schema = source_schema(spark, data_dir, "enrolments")
    cols = [KEY, "ingested_at", *net.feature_names]
    stream = table_stream(spark, data_dir, "enrolments", schema).select(*cols)
    score_stream(stream, net, f"{out}/table", f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/table").drop(BATCH)


# Training monitor ------------------------------------------------------------------------

MONITOR_SCHEMA = (
    "run_id long, model_id long, epochs_run int, monitor string, best_epoch int, best_value double, final_lr double"
)
_STATE_SCHEMA = "epochs string"


def _is_number(v) -> bool:
    return v is not None and not (isinstance(v, float) and v != v)


def summarise_epochs(run_id: int, epochs: dict) -> dict:
    """Best-epoch summary of one run from ``{epoch: [logged_us, model_id, lr, loss, val_loss, val_auc]}``."""
    items = sorted((int(e), v) for e, v in epochs.items())
    last = items[-1]
    has_auc = any(v[5] is not None for _, v in items)
    has_vl = any(v[4] is not None for _, v in items)
    monitor, col, sign = ("val_auc", 5, -1) if has_auc else (("val_loss", 4, 1) if has_vl else ("loss", 3, 1))
    best = None
    for e, v in items:
        x = v[col]
        if _is_number(x) and (best is None or sign * x < sign * best[1]):
            best = (e, x)
    return {
        "run_id": run_id,
        "model_id": max(v[1] for _, v in items if v[1] is not None) if any(v[1] is not None for _, v in items) else None,
        "epochs_run": last[0],
        "monitor": monitor,
        "best_epoch": None if best is None else best[0],
        "best_value": None if best is None else float(best[1]),
        "final_lr": last[1][2],
    }


def _monitor_state(key, batches, state):
    epochs = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            e = str(int(r.epoch))
            row = [int(r.logged_us), None if pd.isna(r.model_id) else int(r.model_id), float(r.lr),
                   float(r.loss) if r.loss is not None else None,
                   float(r.val_loss) if r.has_loss else None,
                   float(r.val_auc) if r.has_auc else None]
            if e not in epochs or row[0] > epochs[e][0]:
                epochs[e] = row
    state.update((json.dumps(epochs),))
    yield pd.DataFrame([summarise_epochs(int(key[0]), epochs)])


def training_monitor_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Per run, the latest version of each epoch in state; emits the run's summary when it changes."""
    rows = stream.select(
        "run_id",
        "model_id",
        "epoch",
        "lr",
        "loss",
        "val_loss",
        "val_auc",
        F.unix_micros("logged_at").alias("logged_us"),
        # pandas can't tell a null from NaN
        F.col("val_loss").isNotNull().alias("has_loss"),
        F.col("val_auc").isNotNull().alias("has_auc"),
    )
    summary = rows.groupBy("run_id").applyInPandasWithState(
        _monitor_state, MONITOR_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    run_to_end(summary, checkpoint, batch_writer(out), output_mode="update")


def stream_training_monitor_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Best epoch per training run, tracked live from the streamed training log."""
    out = out or run_dir(spark, "stream_monitor")
    schema = source_schema(spark, data_dir, "training_epochs")
    training_monitor_stream(table_stream(spark, data_dir, "training_epochs", schema), f"{out}/table", f"{out}/_checkpoint")
    latest = latest_by_batch(read_batches(spark, f"{out}/table"), ["run_id"])
    return latest.select(*[c.split(" ")[0] for c in MONITOR_SCHEMA.split(", ")])


# Running confusion matrix ----------------------------------------------------------------


def confusion_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    rows = stream.where(
        (F.col("split") == "test") & F.col("label").isNotNull() & F.col("probability").isNotNull()
    ).withColumn("predicted", ev.threshold("probability"))
    counts = ev.confusion_counts(rows, ["run_id"])
    run_to_end(counts, checkpoint, batch_writer(out), output_mode="update")


def stream_confusion_matrix_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Confusion matrix per run, updated as test scores arrive."""
    out = out or run_dir(spark, "stream_confusion")
    schema = source_schema(spark, data_dir, "completion_scores")
    confusion_stream(table_stream(spark, data_dir, "completion_scores", schema), f"{out}/table", f"{out}/_checkpoint")
    counts = latest_by_batch(read_batches(spark, f"{out}/table"), ["run_id"])
    return ev.confusion_matrix(counts, ["run_id"])
