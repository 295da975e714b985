"""Parsing landed CSV export lines into typed enrolment records.

The landing table holds one row per line of each export file. Parsing is a
projection over lines, so it runs where the lines are, with no shuffle, and
works the same on a stream. Fields are cut with a JVM regular expression that
follows standard CSV quoting (a quoted field may hold commas; a doubled quote
inside is one quote). A line whose fields, joined back, do not give the line
itself has broken quoting. Malformed lines go to a quarantine table with the
reason instead of failing the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.missing import is_null_token
from learnlytics.schema import COUNT_COLUMNS, DOUBLE_COLUMNS, EXPORT_COLUMNS

# One field after its comma: a quoted field (doubled quotes inside) or a run of plain characters.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"


def unquote(field: Column) -> Column:
    """Field text without its enclosing quotes, doubled quotes made single."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def parse_double(text: Column) -> Column:
    """Double from decimal or scientific text, ``inf``/``-inf``; null when unparseable."""
    lowered = F.lower(text)
    inf = F.when(lowered.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return F.when(lowered.rlike(INFINITY_PATTERN), inf).when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Long from optionally signed digits; null when unparseable or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    long_columns: Sequence[str] = COUNT_COLUMNS,
    double_columns: Sequence[str] = DOUBLE_COLUMNS,
    line_col: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Every data line with ``keep``, the line, its typed fields and ``reason`` (null when accepted).

    Header lines (equal to the column names joined by commas) and empty
    lines are skipped wherever they appear.
    """
    header = ",".join(columns)
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    base = lines.select(*keep, F.col(line_col), text.alias("_text")).where(
        (F.col("_text") != "") & (F.col("_text") != header)
    )
    # With a comma in front, every field follows one, an empty first field too.
    raw = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(FIELD_PATTERN), 1)
    base = base.withColumn("_raw", raw)
    base = base.withColumn("_fields", F.transform("_raw", lambda f: F.when(~is_null_token(unquote(f)), unquote(f))))
    n = len(columns)
    typed = {}
    for i, c in enumerate(columns):
        field = F.try_element_at("_fields", F.lit(i + 1))
        if c in long_columns:
            typed[c] = parse_long(field)
        elif c in double_columns:
            typed[c] = parse_double(field)
        else:
            typed[c] = field
    bad_number = [
        F.when(F.try_element_at("_fields", F.lit(i + 1)).isNotNull() & typed[c].isNull(), F.lit(c))
        for i, c in enumerate(columns)
        if c in long_columns or c in double_columns
    ]
    well_quoted = F.array_join("_raw", ",") == F.col("_text")
    reason = (
        F.when(~well_quoted, F.lit("unclosed or broken quoting"))
        .when(F.size("_raw") != n, F.concat(F.lit("expected 33 fields, found "), F.size("_raw").cast("string")))
        .otherwise(F.concat_ws(",", F.array_compact(F.array(*bad_number))))
    )
    reason = F.when(reason == "", F.lit(None)).otherwise(
        F.when(well_quoted & (F.size("_raw") == n), F.concat(F.lit("unparseable number in "), reason)).otherwise(reason)
    )
    safe = F.when(well_quoted & (F.size("_raw") == n), F.lit(True)).otherwise(F.lit(False))
    return base.select(
        *keep,
        F.col(line_col).alias("line"),
        *[F.when(safe, typed[c]).alias(c) for c in columns],
        reason.alias("reason"),
    )


def accepted_records(parsed: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), columns=EXPORT_COLUMNS) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *columns)


def quarantined_lines(parsed: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")
