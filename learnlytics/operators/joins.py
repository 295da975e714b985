"""Joins against small, aggregated tables.

A side is broadcast only after its bytes have been added up; above the limit
the join is left to Spark's shuffle join (and AQE's runtime choice). The small
side is written once to the shared folder and measured there, so it is
computed once and holds no executor memory afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, written as JSON text, stay within ``BROADCAST_BYTES``."""
    size = F.octet_length(F.to_json(F.struct("*")))
    return (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its size is checked to be small."""
    small = materialize(small)
    return big.join(F.broadcast(small) if fits_broadcast(small) else small, on, how)
