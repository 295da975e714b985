"""Categorical encoders: dummy (one-hot, first level dropped) and ordinal.

Dummy levels come from low-cardinality columns only (the encoding plan caps
them), so they are collected as small state. Ordinal vocabularies can be as
large as an id column, so they stay a dictionary table ``(column, value,
code)`` ranked with range-wise running totals and joined back by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.missing import text_or_null
from learnlytics.operators.impute import text_cells
from learnlytics.operators import joins
from learnlytics.operators.prefix import running_totals
from learnlytics.session import materialize

#: Values that are broadcast when the dictionary as a whole can't be, and their bytes at most.
COMMON_VALUES, COMMON_BYTES = 2_000, 1_000


@dataclass
class DummyEncoder:
    """Sorted levels per column; every level but the first becomes a 0/1 dummy."""

    levels: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], max_levels: int = 1_000) -> DummyEncoder:
        """Collect each column's sorted levels; raises above ``max_levels`` levels per column."""
        found: dict[str, list[str]] = {c: [] for c in columns}
        levels = materialize(text_cells(df, columns).where(F.col("value").isNotNull()).distinct())
        widest = levels.groupBy("column").count().agg(F.max("count")).first()[0] or 0
        if widest > max_levels:
            raise ValueError(f"a column has {widest} levels; use the ordinal encoder for it")
        rows = levels.collect()
        for r in rows:
            found[r["column"]].append(r["value"])
        return cls({c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in found.items()})

    def names(self) -> list[str]:
        return [f"{c}_{v}" for c, levels in self.levels.items() for v in levels[1:]]

    def dummy_columns(self) -> dict[str, F.Column]:
        out = {}
        for c, levels in self.levels.items():
            for v in levels[1:]:
                out[f"{c}_{v}"] = F.col(c).eqNullSafe(F.lit(v)).cast("int")
        return out

    def transform_map(self, df: DataFrame, out: str = "dummies") -> DataFrame:
        cols = self.dummy_columns()
        pairs = [x for name, expr in cols.items() for x in (F.lit(name), expr)]
        value = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
        return df.withColumn(out, value)

    def transform(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        names = self.names()
        lowered = [n.lower() for n in names]
        if len(set(lowered)) != len(lowered):
            raise ValueError("dummy column names collide when case is ignored")
        out = df.withColumns(self.dummy_columns())
        return out.drop(*self.levels) if drop_source else out

    def to_dict(self) -> dict:
        return {"levels": self.levels}


def ordinal_dictionary(df: DataFrame, columns: Sequence[str], null_token: str | None = None) -> DataFrame:
    """``(column, value, code)``: each present value's 0-based rank in binary order.

    With ``null_token``, missing cells count as that text, so they get a code
    of their own like any other level.
    """
    if null_token is None:
        cells = text_cells(df, columns)
    else:
        filled = [F.struct(F.lit(c).alias("column"), F.coalesce(text_or_null(c), F.lit(null_token)).alias("value")) for c in columns]
        cells = df.select(F.inline(F.array(*filled)))
    values = cells.where(F.col("value").isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(values, ["column"], ["value"], ["_one"], inclusive=False, prefix="_before")
    return ranked.select("column", "value", F.col("_before_one").cast("int").alias("code"))


@dataclass
class OrdinalEncoder:
    """Codes from a dictionary table, joined back to the rows by value."""

    dictionary: DataFrame
    columns: list = field(default_factory=list)
    null_token: str | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], null_token: str | None = None) -> OrdinalEncoder:
        return cls(ordinal_dictionary(df, columns, null_token), list(columns), null_token)

    def transform(self, df: DataFrame, suffix: str = "", key: str | None = None) -> DataFrame:
        """Replace each column by its code (or add ``<column><suffix>`` when a suffix is given).

        The dictionary's size is checked once. Under the limit every column's
        lookup is a broadcast hash join. Above it, with a unique row ``key``,
        all columns are coded at once: cells are unpivoted, joined to the
        dictionary on (column, value) and regrouped per row, whatever the
        number of columns; only rarer values are shuffled for the join. Without
        a key each column is a shuffle join.
        """
        dictionary = self.dictionary
        if self.null_token is not None:
            df = df.withColumns({c: F.coalesce(text_or_null(c), F.lit(self.null_token)) for c in self.columns})
        small = joins.fits_broadcast(dictionary)
        if not small and key is not None and self.columns:
            return self._transform_long(df, dictionary, suffix, key)
        out = df
        for c in self.columns:
            d = dictionary.where(F.col("column") == c).select(
                F.col("value").alias(f"_ord_v_{c}"), F.col("code").alias(f"_ord_c_{c}")
            )
            d = F.broadcast(d) if small else d
            out = out.join(d, out[c].eqNullSafe(d[f"_ord_v_{c}"]), "left")
            out = out.withColumn(c + suffix, F.col(f"_ord_c_{c}")).drop(f"_ord_v_{c}", f"_ord_c_{c}")
        return out

    def _transform_long(self, df: DataFrame, dictionary: DataFrame, suffix: str, key: str) -> DataFrame:
        cells = df.select(
            F.col(key).alias("_ord_key"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in self.columns])),
        )
        # The most frequent values are looked up where they are, so that none of them fills a task.
        short = cells.where(F.octet_length("value") <= COMMON_BYTES)
        common = short.groupBy("column", "value").count().orderBy(F.desc("count")).limit(COMMON_VALUES)
        common = materialize(common.join(dictionary, ["column", "value"]).drop("count"))
        found = cells.join(F.broadcast(common), ["column", "value"], "left")
        open_ = F.col("code").isNull() & F.col("value").isNotNull()
        rest = found.where(open_).drop("code").join(dictionary, ["column", "value"], "left")
        coded = found.where(~open_).unionByName(rest)
        per_row = coded.groupBy("_ord_key").agg(
            F.map_from_entries(F.collect_list(F.struct("column", "code"))).alias("_ord_codes")
        )
        out = df.join(per_row, df[key] == per_row["_ord_key"], "left")
        out = out.withColumns({c + suffix: F.col("_ord_codes")[c] for c in self.columns})
        return out.drop("_ord_key", "_ord_codes")

    def transform_map(self, df: DataFrame, out: str = "codes", key: str | None = None) -> DataFrame:
        coded = self.transform(df, suffix="_code", key=key)
        pairs = [x for c in self.columns for x in (F.lit(c), F.col(c + "_code"))]
        value = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
        return coded.withColumn(out, value).drop(*[c + "_code" for c in self.columns])
