"""Profiling: table summary, column profile, type distribution, counts.

Counts of missing cells are one aggregate over the table. Distinct counts
unpivot the table to ``(column, value)`` cells and aggregate them, so each
column's values are spread over the cluster by hash instead of held in one
buffer; partial aggregation collapses repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampType

from learnlytics.functions.missing import finite_or_null, is_missing, is_missing_text
from learnlytics.session import materialize


def _cell_key(c: str, field: StructField) -> Column:
    """Text that is equal exactly when two present cells are equal.

    Doubles fold -0.0 into 0.0; infinities stay values; timestamps compare
    by microseconds.
    """
    dt = field.dataType
    x = F.col(c)
    if isinstance(dt, StringType):
        return x
    if isinstance(dt, (DoubleType, FloatType)):
        return F.when(x == 0, F.lit("0.0")).otherwise(x.cast("string"))
    if isinstance(dt, TimestampType):
        return F.unix_micros(x).cast("string")
    return x.cast("string")


def present_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table ``(column, value)`` of the present cells of ``columns``."""
    fields = {f.name: f for f in df.schema.fields}
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.when(~is_missing(c, fields[c].dataType), _cell_key(c, fields[c])).alias("value"),
            )
            for c in columns
        ]
    )
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, n_unique)``: exact number of distinct present values per column."""
    return present_cells(df, columns).distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``<column>`` = missing cells of each column."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields],
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Rows, columns and missing cells (null, null token, NaN) of a table."""
    per_col = missing_counts(df)
    total = sum((F.col(f"`{c}`") for c in df.columns), F.lit(0))
    return per_col.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        total.cast("bigint").alias("missing_cells"),
    )


def _profile_from_counts(df: DataFrame, n_unique: DataFrame) -> DataFrame:
    fields = df.schema.fields
    per_col = missing_counts(df)
    long = per_col.select(
        "n_rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column"),
                        F.lit(i).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"`{f.name}`").cast("bigint").alias("nulls"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ),
    )
    out = long.join(F.broadcast(n_unique), "column", "left")
    return out.select(
        "column",
        "data_type",
        (F.col("n_rows") - F.col("nulls")).cast("bigint").alias("non_null"),
        "nulls",
        F.bround(F.try_divide(F.col("nulls") * 100.0, F.col("n_rows")), 2).alias("null_pct"),
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
        "position",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, null percentage, exact distinct count."""
    n_unique = distinct_counts(df, df.columns)
    return _profile_from_counts(df, n_unique).orderBy("position").drop("position")


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 2_000) -> DataFrame:
    """Column profile with HyperLogLog distinct counts.

    One aggregate estimates every column's distinct count with relative
    standard deviation ``rsd``. Columns whose estimate is below
    ``exact_below`` are recounted exactly; their few values collapse map-side,
    so the recount costs little.
    """
    est = materialize(
        present_cells(df, df.columns).groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("estimate"))
    )
    small = [r["column"] for r in est.where(F.col("estimate") < exact_below).select("column").collect()]
    est = est.where(~F.col("column").isin(small)).select("column", F.col("estimate").alias("n_unique"))
    if small:
        est = est.unionByName(distinct_counts(df, small))
    return _profile_from_counts(df, est).orderBy("position").drop("position")


def type_distribution(df: DataFrame) -> DataFrame:
    """Number of columns of each data type, read from the table's schema."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    schema = StructType([StructField("data_type", StringType()), StructField("n_columns", LongType())])
    return df.sparkSession.createDataFrame(sorted(counts.items()), schema)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each present value of each text column, plus each column's total.

    ``rank`` orders a column's values by count descending, then value
    ascending (binary order); the total row has a null value and rank 0.
    Ranks are range-wise running counts, so even an id-like column's values
    are ranked across many tasks.
    """
    from learnlytics.operators.prefix import running_totals

    cells = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.when(~is_missing_text(c), F.col(c)).alias("value"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    keyed = counts.withColumns({"_neg": -F.col("count"), "_one": F.lit(1)})
    ranked = running_totals(keyed, ["column"], ["_neg", "value"], ["_one"], prefix="_rank")
    values = ranked.select(
        "column", "value", F.col("count").cast("bigint").alias("count"), F.col("_rank_one").cast("int").alias("rank")
    )
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    totals = named.join(counts.groupBy("column").agg(F.sum("count").alias("count")), "column", "left").select(
        "column",
        F.lit(None).cast("string").alias("value"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(0).alias("rank"),
    )
    return values.unionByName(totals)


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per combination of present key values, plus a grand-total row.

    Rows with any missing key are left out. The total row has null keys and
    ``is_total`` true, and is there even if no row is kept. The total adds up
    the groups' counts, so the table is read once.
    """
    kept = df.where(~reduce(lambda a, b: a | b, [is_missing_text(k) for k in keys]))
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
    none = [F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys]
    groups = counts.select(*keys, F.lit(False).alias("is_total"), "count")
    return groups.unionByName(total.select(*none, F.lit(True).alias("is_total"), "count"))


def encoding_plan(df: DataFrame, columns: Sequence[str], max_onehot: int = 10) -> DataFrame:
    """One-hot for text columns with at most ``max_onehot`` present levels, else ordinal."""
    n = distinct_counts(df.select(*columns), columns)
    spark = df.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, position int")
    out = order.join(n, "column", "left").select(
        "column", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_levels"), "position"
    )
    return out.select(
        "column",
        "n_levels",
        F.when(F.col("n_levels") <= max_onehot, F.lit("onehot")).otherwise(F.lit("ordinal")).alias("encoding"),
        "position",
    ).orderBy("position").drop("position")


def correlations(df: DataFrame, features: Sequence[str], outcomes: dict[str, Column]) -> DataFrame:
    """``feature, outcome, n, correlation``: Pearson's r over the rows where both values are finite.

    It is null when fewer than two rows have both values, or when either side
    has only one distinct value there. Rows are aggregated before the shuffle.
    """
    sides = [finite_or_null(y.cast("double")).alias(f"_y{i}") for i, y in enumerate(outcomes.values())]
    cells = F.array(*(F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(c).cast("double")).alias("_x")) for c in features))
    cells = df.select(*sides, F.inline(cells))
    found = []
    for i, outcome in enumerate(outcomes):
        x, y = F.when(F.col(f"_y{i}").isNotNull(), F.col("_x")), F.when(F.col("_x").isNotNull(), F.col(f"_y{i}"))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        found.append(F.struct(F.lit(outcome).alias("outcome"), F.count(x).alias("n"), r.alias("correlation")))
    return cells.groupBy("feature").agg(F.array(*found).alias("found")).select("feature", F.inline("found"))
