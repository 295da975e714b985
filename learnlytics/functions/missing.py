"""Column expressions for missing and non-finite values.

Exports spell a missing value in many ways. A text cell is missing when it is
null or exactly one of the null tokens (case and spaces matter); a double is
missing when it is null or NaN. Spark keeps NaN apart from null and orders it
above every number, so numeric operators turn NaN and infinities into null
before they aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from learnlytics.schema import NULL_TOKENS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True when the text equals a null token exactly."""
    return col(c).isin(NULL_TOKENS)


def is_missing_text(c: str | Column) -> Column:
    """Null or a null token."""
    c = col(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def is_non_finite(c: str | Column) -> Column:
    """NaN, +inf or -inf; false for null."""
    c = col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else null."""
    c = col(c)
    return F.when(~is_non_finite(c), c)


def is_missing(c: str | Column, data_type: DataType) -> Column:
    """Missing cell for the profile: null, a null token in text, or NaN."""
    c = col(c)
    if isinstance(data_type, StringType):
        return is_missing_text(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def text_or_null(c: str | Column) -> Column:
    """The text, or null when it is missing."""
    c = col(c)
    return F.when(~c.isin(NULL_TOKENS), c)
