"""Training-log cleaning and model selection per run.

A restarted run logs a range of epochs again and some rows are written twice;
the latest logged version of each (run, epoch) counts. Best epochs are
aggregates per run: ``min_by`` over a key that is null for NaN or missing
values, so such values are ignored and the earliest best epoch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.current import latest_per_key


def clean_history(epochs: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the version with the greatest logged_at."""
    return latest_per_key(epochs, ["run_id", "epoch"], "logged_at")


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def _best(c: str, maximise: bool) -> Column:
    value = F.col(c)
    key = F.struct((-value if maximise else value).alias("v"), F.col("epoch").alias("e"))
    return F.min_by(F.struct(value.alias("value"), F.col("epoch").alias("epoch")), F.when(_valid(c), key))


def best_epochs(history: DataFrame) -> DataFrame:
    """Per run: epochs run, monitored metric, earliest best epoch and value, final rate.

    The monitor is val_auc (maximised) when the run logged any, else val_loss,
    else loss (both minimised). NaN counts as logged but never as best.
    """
    agg = history.groupBy("run_id").agg(
        F.max("model_id").alias("model_id"),
        F.max("epoch").alias("epochs_run"),
        F.max_by("lr", "epoch").alias("final_lr"),
        F.count("val_auc").alias("n_auc"),
        F.count("val_loss").alias("n_vl"),
        _best("val_auc", True).alias("b_auc"),
        _best("val_loss", False).alias("b_vl"),
        _best("loss", False).alias("b_loss"),
    )
    monitor = F.when(F.col("n_auc") > 0, F.lit("val_auc")).when(F.col("n_vl") > 0, F.lit("val_loss")).otherwise(F.lit("loss"))
    best = F.when(F.col("n_auc") > 0, F.col("b_auc")).when(F.col("n_vl") > 0, F.col("b_vl")).otherwise(F.col("b_loss"))
    return agg.select(
        "run_id",
        "model_id",
        F.col("epochs_run").cast("int"),
        monitor.alias("monitor"),
        best.getField("epoch").cast("int").alias("best_epoch"),
        best.getField("value").alias("best_value"),
        "final_lr",
    )
