"""Readers for the Parquet tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows at ``path``, or none when an earlier run hasn't written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_state(spark: SparkSession, path: str, schema: str, fit: Callable[[], DataFrame]) -> DataFrame:
    """Fitted state that an earlier run left at ``path``; without one, ``fit`` is called and its rows stored there."""
    if read_if_written(spark, path, schema).isEmpty():
        fit().write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
