"""Jobs over the per-epoch training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators.history import best_epochs, clean_history
from learnlytics.sources.tables import read_table


def clean_training_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history row per run and epoch, the latest logged version winning."""
    return clean_history(read_table(spark, data_dir, "training_epochs"))


CLEAN_TRAINING_HISTORY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn FROM training_epochs
) WHERE rn = 1
"""


def best_epoch_per_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs run, monitored metric, best epoch and value, and final rate per run."""
    return best_epochs(clean_training_history_job(spark, data_dir))


BEST_EPOCH_PER_RUN_SQL = f"""
WITH h AS ({CLEAN_TRAINING_HISTORY_SQL}),
r AS (
  SELECT run_id, max(model_id) AS model_id, max(epoch)::INTEGER AS epochs_run, arg_max(lr, epoch) AS final_lr,
    count(val_auc) AS n_auc,
    count(val_loss) AS n_vl
  FROM h GROUP BY 1
),
m AS (
  SELECT r.*, CASE WHEN n_auc > 0 THEN 'val_auc' WHEN n_vl > 0 THEN 'val_loss' ELSE 'loss' END AS monitor FROM r
),
v AS (
  SELECT h.run_id, h.epoch,
    CASE m.monitor WHEN 'val_auc' THEN -h.val_auc WHEN 'val_loss' THEN h.val_loss ELSE h.loss END AS key,
    CASE m.monitor WHEN 'val_auc' THEN h.val_auc WHEN 'val_loss' THEN h.val_loss ELSE h.loss END AS value
  FROM h JOIN m USING (run_id)
),
b AS (
  SELECT run_id, arg_min(epoch, (key, epoch)) AS best_epoch, arg_min(value, (key, epoch)) AS best_value
  FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
)
SELECT m.run_id, m.model_id, m.epochs_run, m.monitor, b.best_epoch::INTEGER AS best_epoch, b.best_value, m.final_lr
FROM m LEFT JOIN b USING (run_id)
"""
