"""Structured Streaming building blocks: file sources, idempotent sinks, runs.

Sinks write each micro-batch into its own ``_batch=<id>`` folder with
overwrite. A batch that is replayed after a restart (same id, same offsets
from the checkpoint) rewrites the same folder, so every batch lands exactly
once. Keyed results are change logs: readers take the latest batch's row per
key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.sources.tables import read_table, table_path

BATCH = "_batch"


def table_stream(
    spark: SparkSession, data_dir: str, table: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of ``table``, one file or a folder of them, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a glob, the path may name a file; Spark takes a plain path for a folder.
    path = table_path(data_dir, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def source_schema(spark: SparkSession, data_dir: str, table: str):
    return read_table(spark, data_dir, table).schema


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``<path>/_batch=<id>`` (overwrite: idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    writer: Callable,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint`` when run again."""
    q = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        q = q.queryName(name)
    query = q.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by a batch sink, with their ``_batch`` id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_by_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest change per key across batches (the largest ``_batch``)."""
    cols = [c for c in df.columns if c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), BATCH).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])

