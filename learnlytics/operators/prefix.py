"""Running totals and ranks over ordered groups without a one-task window.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task. A
group here can be a whole table (one class of a split, one run's scores, one
column's values), so instead Spark's range partitioning sorts the rows into
partitions by group and all order columns, totals per group and partition are
added up over a small table, and each row's total is that offset plus a window
within its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import materialize

_GROUP = "_pfx_group"
RANGE = "_pfx_range"


def _order_cols(order_cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]


def count_below(bounds: str, x: Column, n_ranges: int) -> Column:
    """Number of entries of the sorted ``bounds`` (``n_ranges - 1`` of them) below ``x``.

    A branch-free binary search written as a fold over the step sizes, so it
    runs inside the JVM in ``log2(n_ranges)`` comparisons per row.
    """
    steps = []
    step = n_ranges // 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda lo, s: lo + F.when(F.element_at(F.col(bounds), lo + s) < x, s).otherwise(0),
    )


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n_ranges: int | None = None) -> DataFrame:
    """Rows with the number of their range partition, written so that the numbers stay."""
    by = [F.col(k).asc() for k in keys] + list(order)
    ranged = df.repartitionByRange(n_ranges, *by) if n_ranges else df.repartitionByRange(*by)
    return materialize(ranged.withColumn(RANGE, F.spark_partition_id()))


def join_ranges(ranged: DataFrame, extra: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join values per group and range, null groups included."""
    renamed = extra.withColumnsRenamed({k: f"_pfx_k{i}" for i, k in enumerate([*keys, RANGE])})
    same = [ranged[k].eqNullSafe(renamed[f"_pfx_k{i}"]) for i, k in enumerate([*keys, RANGE])]
    return ranged.join(renamed, same)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
    n_ranges: int | None = None,
    prefix: str = "cum_",
    written: bool = False,
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over earlier rows of the same group.

    Rows are ordered by ``order_cols`` (descending when asked); the total
    includes the row itself when ``inclusive``. The order columns must be
    unique within a group, as after an aggregation by them. The input is written to the shared folder first
    unless ``written`` says it already comes from there.
    """
    group_cols = list(group_cols)
    df = df if written else materialize(df)
    keys = list(group_cols) if group_cols else [_GROUP]
    end = 0 if inclusive else -1
    base = df if group_cols else df.withColumn(_GROUP, F.lit(0))
    ranged = in_ranges(base, keys, _order_cols(order_cols, descending), n_ranges)
    totals = ranged.groupBy(*keys, RANGE).agg(*[F.sum(v).alias(f"_pfx_t_{v}") for v in value_cols])
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        RANGE,
        *[F.coalesce(F.sum(f"_pfx_t_{v}").over(before), F.lit(0)).alias(f"_pfx_o_{v}") for v in value_cols],
    )
    joined = join_ranges(ranged, offsets, keys)
    within = (
        Window.partitionBy(*keys, RANGE)
        .orderBy(*_order_cols(order_cols, descending))
        .rowsBetween(Window.unboundedPreceding, end)
    )
    out = joined.select(
        *df.columns,
        *[(F.col(f"_pfx_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{prefix}{v}") for v in value_cols],
    )
    return out


def next_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
    n_ranges: int | None = None,
    prefix: str = "next_",
    written: bool = False,
) -> DataFrame:
    """Add ``<prefix><v>``: ``v`` of the following row in the group's order (null for the last).

    Like ``running_totals`` this works range by range; the row after a range's
    last row is the first row of the next non-empty range.
    """
    group_cols = list(group_cols)
    df = df if written else materialize(df)
    keys = list(group_cols) if group_cols else [_GROUP]
    order = _order_cols(order_cols, descending)
    base = df if group_cols else df.withColumn(_GROUP, F.lit(0))
    ranged = in_ranges(base, keys, order, n_ranges)
    first_key = F.struct(*[F.col(c) for c in order_cols])
    pick = F.min_by if not descending else F.max_by
    firsts = ranged.groupBy(*keys, RANGE).agg(
        pick(F.struct(*[F.col(v) for v in value_cols]), first_key).alias("_pfx_first")
    )
    following = Window.partitionBy(*keys).orderBy(RANGE)
    firsts = firsts.select(*keys, RANGE, F.lead("_pfx_first").over(following).alias("_pfx_next_first"))
    joined = join_ranges(ranged, firsts, keys)
    within = Window.partitionBy(*keys, RANGE).orderBy(*order)
    out = joined.select(
        *df.columns,
        *[
            F.when(F.lead(F.lit(1)).over(within).isNull(), F.col(f"_pfx_next_first.{v}"))
            .otherwise(F.lead(v).over(within))
            .alias(f"{prefix}{v}")
            for v in value_cols
        ],
    )
    return out
