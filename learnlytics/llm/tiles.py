"""Pairwise comparison of bounded blocks of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Send each row to the tiles in which its block meets every block of its group.

    A group is cut into ``blocks`` blocks by the hash of ``key``. Tile
    (i, j), i <= j, gets the rows of blocks i and j, so grouping by the group,
    ``tile_low`` and ``tile_high`` brings every two rows of a group together
    while no task holds more than two blocks. Adds ``block``, ``tile_low`` and
    ``tile_high``; a group of one block has one tile and no row is copied.
    """
    block = F.pmod(F.xxhash64(key), blocks.cast("long"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))
    rows = rows.withColumn("block", block).withColumn("met", met)
    return rows.withColumns({"tile_low": F.least("block", "met"), "tile_high": F.greatest("block", "met")}).drop("met")
