"""Standardisation with population statistics, and its inverse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    """Fitted means and population standard deviations per column.

    ``z = (x - mean) / std``, or 0 for a column that was constant when fitted;
    ``inverse`` maps ``z`` back with ``z * std + mean``.
    """

    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        return cls.fit_expressions(df, {c: F.col(c) for c in columns})

    @classmethod
    def fit_expressions(cls, df: DataFrame, named: dict) -> Standardizer:
        """Fit on expressions keyed by name (one aggregate for all of them)."""
        names = list(named)
        row = df.agg(
            *[F.avg(named[c]).alias(f"m_{i}") for i, c in enumerate(names)],
            *[F.stddev_pop(named[c]).alias(f"s_{i}") for i, c in enumerate(names)],
        ).first()
        return cls(
            {c: row[f"m_{i}"] for i, c in enumerate(names)},
            {c: row[f"s_{i}"] for i, c in enumerate(names)},
        )

    def scaled(self, c: str, x=None):
        x = F.col(c) if x is None else x
        m, s = self.means.get(c), self.stds.get(c)
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x.cast("double") - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        columns = list(self.means) if columns is None else columns
        return df.withColumns({c: self.scaled(c) for c in columns})

    def inverse(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        columns = list(self.means) if columns is None else columns
        out = {}
        for c in columns:
            m, s = self.means.get(c), self.stds.get(c)
            out[c] = F.col(c) * F.lit(s if s else 1.0) + F.lit(m if m is not None else 0.0)
        return df.withColumns(out)

    def to_dict(self) -> dict:
        return {"means": self.means, "stds": self.stds}
