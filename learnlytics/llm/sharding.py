"""Shards by jump consistent hashing.

A key jumps through ever larger shard numbers, each jump drawn from the key
alone; the last number below the shard count is its shard. Adding a shard at
the end moves only the keys whose next jump lands there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import written

SLOT_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards`` - 1 of each 64-bit key."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving, jump = moving[jump < shards], jump[jump < shards]
        shard[moving] = jump
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a row by its 64-bit key."""

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards), dtype="int32")

    return shard(key)


def assign_shards(rows: DataFrame, id_col: str, shards: int, columns: dict[str, Column] | None = None) -> DataFrame:
    """Shard and slot of every row.

    Returns ``id_col``, the given ``columns``, ``shard``, ``slot`` (the row's
    place in its shard, without gaps from 0) and ``grown_shard`` (its shard if
    there were one more). The shard depends on the id's value and the shard
    count only, so rows that repeat an id share a shard, as do rows without
    one. Slots are counted within small hash ranges of each shard and then
    shifted by the ranges before, so a shard is never sorted as a whole.
    """
    key = F.xxhash64(F.col(id_col).cast("string"))
    rows = rows.select(F.col(id_col).alias("id"), key.alias("key"), *(c.alias(n) for n, c in (columns or {}).items()))
    rows = rows.withColumns({"shard": shard_of(F.col("key"), shards), "grown_shard": shard_of(F.col("key"), shards + 1)})
    rows = written(rows, "shards")
    ranges = 16 + rows.count() // (shards * SLOT_ROWS)
    rows = rows.withColumn("range", F.pmod(F.xxhash64("key", "id", *(columns or {})), F.lit(ranges)))
    sizes = rows.groupBy("shard", "range").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("shard").orderBy("range")) - F.col("size")
    offsets = sizes.select("shard", "range", before.alias("before"))
    order = Window.partitionBy("shard", "range").orderBy("key", "id", *(columns or {}))
    slot = F.col("before") + F.row_number().over(order) - 1
    placed = rows.join(offsets, ["shard", "range"]).withColumn("slot", slot)
    return placed.select(F.col("id").alias(id_col), *(columns or {}), "shard", "slot", "grown_shard")


def write_shards(rows: DataFrame, id_col: str, shards: int, path: str) -> None:
    """Write whole rows as Parquet, one folder ``shard=N`` per shard."""
    key = F.xxhash64(F.col(id_col).cast("string"))
    rows.withColumn("shard", shard_of(key, shards)).write.partitionBy("shard").parquet(path)
