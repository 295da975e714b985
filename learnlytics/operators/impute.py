"""Imputers: exact median, approximate median and mode.

Fitting reduces each column to one fill value (small state kept on the
driver and saved with the preparation); transforming is a projection.
Cells are unpivoted to ``(column, value)`` so that all columns are fitted by
one distributed job instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.missing import finite_or_null, text_or_null
from learnlytics.operators.quantiles import exact_medians


def numeric_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` for present numeric cells; NaN and infinities count as missing."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), finite_or_null(F.col(c).cast("double")).alias("value")) for c in columns]
    )
    return df.select(F.inline(cells))


def text_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value)`` for present text cells; null tokens count as missing."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), text_or_null(c).alias("value")) for c in columns])
    return df.select(F.inline(cells))


@dataclass
class FillModel:
    """Fitted fill values; ``transform`` casts numeric columns to double when ``numeric``."""

    fills: dict = field(default_factory=dict)
    numeric: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.fills.items():
            if self.numeric:
                x = finite_or_null(F.col(c).cast("double"))
                out[c] = F.coalesce(x, F.lit(v).cast("double")) if v is not None else x
            else:
                x = text_or_null(c)
                out[c] = F.coalesce(x, F.lit(v)) if v is not None else x
        return df.withColumns(out)

    def to_dict(self) -> dict:
        return {"fills": self.fills, "numeric": self.numeric}


#: Accuracy of the sketch that tells where medians are, and the part of all values on each side that is searched.
SKETCH_SIZE, MARGIN = 4_096, 0.005
#: Different values around the medians that are brought to the driver at most.
NEAR_VALUES = 200_000


def fit_median(df: DataFrame, columns: Sequence[str]) -> FillModel:
    """Exact median of each column's present values (mean of the middle two for an even count).

    A first scan sketches all columns, which narrows each median down to a
    small range. A second one counts each column's values and those below its
    range, and a third one each value in the range, so that only these few are
    grouped. Only if the ranges hold very many different values, or a sketch
    was off, are the values ordered by Spark.
    """
    if not columns:
        return FillModel({}, numeric=True)
    values = {c: finite_or_null(F.col(c).cast("double")) for c in columns}
    quantiles = F.array(F.lit(0.5 - MARGIN), F.lit(0.5 + MARGIN))
    sketches = df.agg(*(F.kll_sketch_agg_double(x, SKETCH_SIZE).alias(f"s{i}") for i, x in enumerate(values.values())))
    ranges = sketches.select(
        *(
            F.when(F.kll_sketch_get_n_double(f"s{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", quantiles)).alias(f"r{i}")
            for i in range(len(values))
        )
    ).first()
    held = {c: r for c, r in zip(columns, ranges) if r is not None}
    if not held:
        return FillModel(dict.fromkeys(columns), numeric=True)
    places = list(enumerate(held.items()))
    sizes = df.agg(*(F.struct(F.count(values[c]), F.count_if(values[c] < low)) for _, (c, (low, _)) in places)).first()
    # The bounds are finite, so what is between them is too. Spark compiles short expressions only: longer ones take ten times as long.
    near = F.array(*(F.when(F.col(c).cast("double").between(low, high), F.col(c).cast("double")) for _, (c, (low, high)) in places))
    counts = df.select(F.posexplode(near).alias("place", "value")).where("value is not null").groupBy("place", "value").count()
    near = counts.limit(NEAR_VALUES + 1).collect()
    found = {}
    if len(near) <= NEAR_VALUES:
        for i, (c, _) in places:
            found[c] = _middle([(r["value"], r["count"]) for r in near if r["place"] == i], *sizes[i])
    left = [c for c in held if not math.isfinite(found.get(c, math.inf))]
    if left:
        medians = exact_medians(numeric_cells(df, left), ["column"], "value")
        found |= {r["column"]: r["median"] for r in medians.collect()}
    return FillModel({c: found.get(c) for c in columns}, numeric=True)


def _middle(counts: list[tuple[float, int]], total: int, below: int) -> float:
    """Median of ``total`` values, by the numbers of those around it and how many are ``below`` these; not finite if it isn't among them."""
    before, middle = below, []
    for value, n in sorted(counts):
        middle += [value for place in ((total - 1) // 2, total // 2) if before <= place < before + n]
        before += n
    if len(middle) < 2:
        return math.inf
    one, other = middle
    return one if one == other else (one + other) / 2


def approx_median_table(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """``(column, n_present, fill)``: a present value within ``n / accuracy`` ranks of the median."""
    cells = numeric_cells(df, columns).where(F.col("value").isNotNull())
    stats = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_present"), F.percentile_approx("value", 0.5, accuracy).alias("fill")
    )
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    return (
        order.join(stats, "column", "left")
        .select("column", F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"), "fill", "position")
        .orderBy("position")
        .drop("position")
    )


def mode_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, mode)``: the most frequent present value; ties go to the smallest value."""
    counts = text_cells(df, columns).where(F.col("value").isNotNull()).groupBy("column", "value").count()
    return counts.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("count")).alias("k"), F.col("value"))).alias("mode")
    )


def fit_mode(df: DataFrame, columns: Sequence[str]) -> FillModel:
    found = {r["column"]: r["mode"] for r in mode_table(df, columns).collect()}
    return FillModel({c: found.get(c) for c in columns}, numeric=False)
