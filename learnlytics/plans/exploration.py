"""Exploration jobs over the landed enrolment table.

Each job takes a Spark session and the folder holding the tables, reads what
it needs and returns a lazy DataFrame. The SQL constants state the same
results for DuckDB over the same tables and serve as tests of the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import profile
from learnlytics.schema import CATEGORICAL_COLUMNS, ENROLMENT_COLUMNS, NULL_TOKENS
from learnlytics.sources.tables import read_table

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ({_TOKENS_SQL}))"


def enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrolments")


def group_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments per category and course name, with a grand total."""
    return profile.group_counts(enrolments(spark, data_dir), ["Category", "Course_Name"])


GROUP_COUNTS_SQL = f"""
WITH kept AS (
  SELECT Category, Course_Name FROM enrolments
  WHERE {_present_sql('Category')} AND {_present_sql('Course_Name')}
)
SELECT Category, Course_Name, false AS is_total, count(*)::BIGINT AS count FROM kept GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, true, count(*)::BIGINT FROM kept
"""


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each course name and category, ranked, with column totals."""
    return profile.value_counts(enrolments(spark, data_dir), ["Course_Name", "Category"])


VALUE_COUNTS_SQL = f"""
WITH cells AS (
  SELECT 'Course_Name' AS "column", Course_Name AS value FROM enrolments WHERE {_present_sql('Course_Name')}
  UNION ALL
  SELECT 'Category', Category FROM enrolments WHERE {_present_sql('Category')}
), counts AS (
  SELECT "column", value, count(*)::BIGINT AS count FROM cells GROUP BY 1, 2
)
SELECT "column", value, count,
       (row_number() OVER (PARTITION BY "column" ORDER BY count DESC, encode(value) ASC))::INTEGER AS rank
FROM counts
UNION ALL
SELECT "column", NULL, sum(count)::BIGINT, 0 FROM counts GROUP BY 1
"""


def table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells of the enrolment table."""
    return profile.table_summary(enrolments(spark, data_dir))


def _missing_sql(c: str, kind: str) -> str:
    if kind == "string":
        return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"
    if kind == "double":
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def _kinds() -> dict[str, str]:
    from learnlytics.schema import COUNT_COLUMNS, DOUBLE_COLUMNS

    out = {}
    for c in ENROLMENT_COLUMNS:
        if c in COUNT_COLUMNS:
            out[c] = "bigint"
        elif c in DOUBLE_COLUMNS:
            out[c] = "double"
        elif c == "ingested_at":
            out[c] = "timestamp"
        else:
            out[c] = "string"
    return out


TABLE_SUMMARY_SQL = (
    "SELECT count(*)::BIGINT AS n_rows, 35 AS n_columns, ("
    + " + ".join(f"count_if({_missing_sql(c, k)})" for c, k in _kinds().items())
    + ")::BIGINT AS missing_cells FROM enrolments"
)


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing counts, null percentage and exact distinct count per column."""
    return profile.column_profile(enrolments(spark, data_dir))


def _key_sql(c: str, kind: str) -> str:
    if kind == "double":
        return f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END"
    return c


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", '{k}' AS data_type,
       count_if(NOT {_missing_sql(c, k)})::BIGINT AS non_null,
       count_if({_missing_sql(c, k)})::BIGINT AS nulls,
       round(100.0 * count_if({_missing_sql(c, k)}) / count(*), 2)::DOUBLE AS null_pct,
       count(DISTINCT CASE WHEN NOT {_missing_sql(c, k)} THEN {_key_sql(c, k)} END)::BIGINT AS n_unique
FROM enrolments"""
    for c, k in _kinds().items()
)


def approx_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile with approximate distinct counts for very large tables."""
    return profile.approx_column_profile(enrolments(spark, data_dir))


def type_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of enrolment columns of each data type."""
    return profile.type_distribution(enrolments(spark, data_dir))


def encoding_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot or ordinal encoding for each categorical column by its level count."""
    return profile.encoding_plan(enrolments(spark, data_dir), CATEGORICAL_COLUMNS)


ENCODING_PLAN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT CASE WHEN {_present_sql(c)} THEN {c} END)::BIGINT AS n_levels,
       CASE WHEN count(DISTINCT CASE WHEN {_present_sql(c)} THEN {c} END) <= 10 THEN 'onehot' ELSE 'ordinal' END AS encoding
FROM enrolments"""
    for c in CATEGORICAL_COLUMNS
)


def select_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every enrolment column and the order of features."""
    from learnlytics.operators.roles import select_roles

    return select_roles(enrolments(spark, data_dir))

