"""Spark session settings and the shared working folder.

Jobs write intermediate tables, fitted state, models and stream checkpoints
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared storage on a cluster, so everything in it survives the loss of an
executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep one row per student or version in state: keep it in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # NumPy work in Python tasks: one BLAS thread per task, so concurrent tasks do not oversubscribe cores.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "learnlytics", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when only that is set.
    When neither is set, a local-mode session gets a scratch folder of its
    own (there is only one machine); on a cluster this raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        import tempfile

        value = tempfile.mkdtemp(prefix="learnlytics-local-")
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/learnlytics/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage (later plans stay small and a lost executor's work is
    re-read, not recomputed) and fixes the rows of non-deterministic steps.
    An eager checkpoint computes its input once, so it needn't be cached.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
