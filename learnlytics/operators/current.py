"""Latest version of each keyed record.

Exports re-deliver rows (exact copies) and re-send corrected rows later. The
current table keeps, per key, the row with the greatest version column. It is
an aggregation: ``max_by`` combines map-side, so copies collapse before the
shuffle. Each column is an aggregate of its own, so Spark drops those that
nobody reads and prunes them from the scan.

A stored current table is merged when it is read: a batch adds its own rows
only, and every few batches the table is written as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "_batch"
#: Batches from one writing of the whole table to the next, and folders that batches take in turn.
WHOLE_EVERY = 8
SLOTS = 2 * WHOLE_EVERY
#: Rows that one task merges, about, once a table is too large for the usual number of shuffle partitions.
TASK_ROWS = 262_144


def dealt_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of a stored table, dealt out by key to more tasks than usual if it is large; else ``df`` as it is.

    So what one task of a merge reads doesn't grow with the table.
    """
    tasks = -(-df.count() // TASK_ROWS)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *([keys] if isinstance(keys, str) else keys))


def latest_per_key(df: DataFrame, keys: str | Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``, columns unchanged.

    Rows equal in key and version must be copies, so the result is unique.
    Idempotent: applying it to its own output, or to the input plus any
    subset of it, gives the same rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    latest = [F.max_by(c, version_col).alias(c) for c in cols if c not in keys and c != version_col]
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *latest).select(*cols)


def _live(spark: SparkSession, out: str, newest: int) -> DataFrame:
    """Rows that make up the table after batch ``newest``: those since the last whole table that is surely complete."""
    first = max(newest // WHOLE_EVERY * WHOLE_EVERY - 1, 0)
    slots = [batch % SLOTS for batch in range(first, newest + 1)]
    return spark.read.parquet(out).where(F.col("slot").isin(slots)).drop("slot", BATCH)


def upsert(rows: DataFrame, out: str, keys: str | Sequence[str], version_col: str, batch_id: int) -> None:
    """Merge ``rows`` into the table of latest versions at ``out``; batches count up from 0.

    A batch writes the latest versions among its own rows. Each
    ``WHOLE_EVERY``-th one writes the whole table instead, so that readers never
    merge many batches. Batches take turns in ``SLOTS`` folders, so one that
    stops halfway is repeated from intact rows, and rows of a half-written batch
    do no harm: they are versions like any others.
    """
    if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
        rows = _live(rows.sparkSession, out, batch_id - 1).unionByName(rows)
    added = latest_per_key(rows, keys, version_col).withColumn(BATCH, F.lit(batch_id))
    added.write.mode("overwrite").parquet(f"{out}/slot={batch_id % SLOTS}")


def read_upserted(spark: SparkSession, out: str, keys: str | Sequence[str], version_col: str) -> DataFrame:
    """The table that ``upsert`` keeps: one row per key, the latest version of all batches."""
    newest = spark.read.parquet(out).agg(F.max(BATCH)).first()[0]
    return latest_per_key(dealt_by_key(_live(spark, out, newest or 0), keys), keys, version_col)


def corrections(df: DataFrame, key: str, version_col: str, columns: Sequence[str]) -> DataFrame:
    """Every value in ``columns`` that a later version of a record changed.

    One row per key, version and changed column, with the old and the new value
    as text or as number. Nulls equal nulls and NaN equals NaN. Versions are
    compared with the row before them, so copies of a version, which stand side
    by side, change nothing.
    """
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(key).orderBy(version_col))
    rows = df.select(key, version_col, *columns, before.alias("_before")).where("_before is not null")

    def changed(column: str) -> Column:
        old, new = F.col("_before")[column], F.col(column)
        text = kinds[column] == "string"
        none_text, none_number = F.lit(None).cast("string"), F.lit(None).cast("double")
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(
                F.lit(column).alias("column"),
                (old if text else none_text).alias("old_text"),
                (new if text else none_text).alias("new_text"),
                (none_number if text else old.cast("double")).alias("old_number"),
                (none_number if text else new.cast("double")).alias("new_number"),
            ),
        )

    return rows.select(key, version_col, F.inline(F.array_compact(F.array(*map(changed, columns)))))
