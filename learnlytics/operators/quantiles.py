"""Exact order statistics by distributed selection.

Spark's exact ``median``/``percentile`` keep every distinct value of a group
in one aggregation buffer. Here the values are first counted per distinct
value (combined map-side), then ranked with range-wise running totals, and
only the rows holding the wanted ranks are kept, so no task ever holds a whole
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.joins import join_small
from learnlytics.operators.prefix import running_totals
from learnlytics.session import materialize

_CONST = "_q_group"


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Number ``_n`` of each present value of a group, written to the shared folder."""
    present = df.where(F.col(value_col).isNotNull())
    return materialize(present.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")))


def order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float], counted: bool = False
) -> DataFrame:
    """For each group and ``q`` in ``probs``: the two order statistics around ``q``.

    Returns ``group_cols, q, frac, lo, hi, size`` where the numpy-style linear
    position is ``q * (size - 1)``; ``lo`` and ``hi`` are the values at its
    floor and ceiling and ``frac`` its fractional part. ``counted`` says that
    ``df`` comes from ``value_counts``.
    """
    group_cols = list(group_cols)
    if not group_cols:
        df = df.withColumn(_CONST, F.lit(0))
        group_cols = [_CONST]
    vals = df if counted else value_counts(df, group_cols, value_col)
    ranked = running_totals(vals, group_cols, [value_col], ["_n"], prefix="_cum", written=True)
    sizes = vals.groupBy(*group_cols).agg(F.sum("_n").alias("size"))
    pos = F.col("q") * (F.col("size") - 1)
    targets = sizes.select(*group_cols, "size", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    targets = targets.select(
        *group_cols,
        "size",
        "q",
        (pos - F.floor(pos)).alias("frac"),
        (F.floor(pos) + 1).cast("long").alias("r_lo"),
        F.least(F.floor(pos) + 2, F.col("size")).cast("long").alias("r_hi"),
    )
    joined = join_small(ranked, targets, group_cols)
    start = F.col("_cum_n") - F.col("_n")
    has_lo = (start < F.col("r_lo")) & (F.col("r_lo") <= F.col("_cum_n"))
    has_hi = (start < F.col("r_hi")) & (F.col("r_hi") <= F.col("_cum_n"))
    out = (
        joined.where(has_lo | has_hi)
        .groupBy(*group_cols, "q")
        .agg(
            F.max(F.when(has_lo, F.col(value_col))).alias("lo"),
            F.max(F.when(has_hi, F.col(value_col))).alias("hi"),
            F.first("frac").alias("frac"),
            F.first("size").alias("size"),
        )
    )
    if group_cols == [_CONST]:
        out = out.drop(_CONST)
    return out


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float], counted: bool = False
) -> DataFrame:
    """``group_cols, q, value``: quantiles with linear interpolation between order statistics."""
    stats = order_statistics(df, group_cols, value_col, probs, counted)
    lo, hi, t = F.col("lo"), F.col("hi"), F.col("frac")
    diff = hi - lo
    value = F.when(t >= 0.5, hi - diff * (1 - t)).otherwise(lo + diff * t)
    return stats.select(*group_cols, "q", value.alias("value"))


def exact_medians(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``group_cols, median``: the middle value, or the mean of the two middle values."""
    stats = order_statistics(df, group_cols, value_col, [0.5])
    middle = F.when(F.col("frac") == 0, F.col("lo")).otherwise((F.col("lo") + F.col("hi")) / 2)
    return stats.select(*group_cols, middle.alias("median"), "size")
