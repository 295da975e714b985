"""Reading enrolment CSV files directly.

Files are read with a header as text, null tokens become null, and column
types are either given or inferred in one aggregate: a column is bigint when
every present value parses as a whole number, double when every present
value parses as a number (``inf`` included), else string. A column with no
present value is double, as a missing-only numeric column would be.

By default a line is a record, so large files are split among tasks. Files in
which quoted fields hold line breaks are read with ``multi_line``, one task a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learnlytics.schema import NULL_TOKENS
from learnlytics.sources.csv_lines import parse_double, parse_long


def read_raw_csv(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool = False
) -> DataFrame:
    """All columns as text, with null tokens turned into null."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .csv(path)
    )
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(list(null_tokens)), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """``{column: bigint | double | string}`` from one aggregate over the text columns."""
    aggs = []
    for i, c in enumerate(df.columns):
        x = F.col(f"`{c}`")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(x.isNotNull() & parse_long(x).isNotNull()).alias(f"l{i}"),
            F.count_if(x.isNotNull() & parse_double(x).isNotNull()).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(df.columns):
        n, longs, doubles = row[f"n{i}"], row[f"l{i}"], row[f"d{i}"]
        if n == 0:
            out[c] = "double"
        elif longs == n:
            out[c] = "bigint"
        elif doubles == n:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = False
) -> DataFrame:
    """Typed DataFrame from CSV files; types from ``schema`` or inferred."""
    text = read_raw_csv(spark, path, multi_line=multi_line)
    if schema is None:
        types = infer_types(text)
    else:
        struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        types = {f.name: f.dataType.simpleString() for f in struct.fields}
    cols = []
    for c in text.columns:
        x = F.col(f"`{c}`")
        t = types.get(c, "string")
        if t == "bigint":
            cols.append(parse_long(x).alias(c))
        elif t == "double":
            cols.append(parse_double(x).alias(c))
        elif t == "string":
            cols.append(x.alias(c))
        else:
            cols.append(x.try_cast(t).alias(c))
    return text.select(*cols)
