"""Jobs over the current enrolment table: merge, labels, dates and derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.missing import finite_or_null
from learnlytics.operators import features as feat
from learnlytics.operators.current import BATCH, corrections, dealt_by_key, latest_per_key, read_upserted, upsert
from learnlytics.operators.profile import correlations
from learnlytics.schema import (
    CALENDAR_FEATURES,
    DERIVED_FEATURES,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    KEY,
    NULL_TOKENS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TARGETS,
)
from learnlytics.session import materialize, run_dir
from learnlytics.sources.tables import read_if_written, read_table, stored_state

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def current_enrolments(df: DataFrame) -> DataFrame:
    """One row per Student_ID: the latest delivery (greatest ingested_at)."""
    return latest_per_key(df, KEY, "ingested_at")


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_enrolments(dealt_by_key(read_table(spark, data_dir, "enrolments"), KEY))


def current_enrolments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all delivered rows into one current row per student enrolment.

    The rows are merged into the current table under ``out``, if an earlier run left one there.
    """
    table = f"{out or run_dir(spark, 'current')}/table"
    rows = dealt_by_key(read_table(spark, data_dir, "enrolments"), KEY)
    done = read_if_written(spark, table, f"{BATCH} int").agg(F.max(BATCH)).first()[0]
    upsert(rows, table, KEY, "ingested_at", 0 if done is None else done + 1)
    return read_upserted(spark, table, KEY, "ingested_at")


CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY ingested_at DESC) AS rn FROM enrolments
) WHERE rn = 1
"""

CURRENT_ENROLMENTS_SQL = CURRENT_SQL

CORRECTABLE_COLUMNS = [c for c in EXPORT_COLUMNS if c != KEY]


def enrolment_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a re-sent enrolment row corrected, to find what rests on outdated values."""
    return corrections(read_table(spark, data_dir, "enrolments"), KEY, "ingested_at", CORRECTABLE_COLUMNS)


def _correction_sql(c: str) -> str:
    kind, other = ("number", "text") if c in NUMERIC_COLUMNS else ("text", "number")
    types = {"number": "DOUBLE", "text": "VARCHAR"}
    return f"""
SELECT Student_ID, ingested_at, '{c}' AS "column",
  old_{c}::{types[kind]} AS old_{kind}, {c}::{types[kind]} AS new_{kind},
  NULL::{types[other]} AS old_{other}, NULL::{types[other]} AS new_{other}
FROM pairs WHERE version > 1 AND old_{c} IS DISTINCT FROM {c}"""


ENROLMENT_CORRECTIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (Student_ID, ingested_at) * FROM enrolments),
pairs AS (
  SELECT *, row_number() OVER w AS version, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in CORRECTABLE_COLUMNS)}
  FROM versions WINDOW w AS (PARTITION BY Student_ID ORDER BY ingested_at)
)
{" UNION ALL BY NAME ".join(_correction_sql(c) for c in CORRECTABLE_COLUMNS)}
"""


def null_non_finite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN and infinite measures become null in the current rows."""
    return feat.null_non_finite(read_current(spark, data_dir)).select(KEY, *DOUBLE_COLUMNS)


NULL_NON_FINITE_SQL = (
    "SELECT Student_ID, "
    + ", ".join(f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in DOUBLE_COLUMNS)
    + f" FROM ({CURRENT_SQL})"
)


def map_completion_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label from the completion text: exact 'Completed' 1, 'Not Completed' 0."""
    return feat.with_label(read_current(spark, data_dir)).select(KEY, "Completed", "label")


MAP_COMPLETION_LABEL_SQL = f"""
SELECT Student_ID, Completed,
  CASE WHEN Completed = 'Completed' THEN 1 WHEN Completed = 'Not Completed' THEN 0 END::INTEGER AS label
FROM ({CURRENT_SQL})
"""


def repair_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label repaired from the quiz score when the table has fewer than two classes."""
    labelled = feat.with_label(read_current(spark, data_dir))
    return feat.repair_label(labelled).select(KEY, "label", "repaired")


REPAIR_LABEL_SQL = f"""
WITH l AS ({MAP_COMPLETION_LABEL_SQL.replace('SELECT Student_ID, Completed,', 'SELECT Student_ID, Quiz_Score_Avg,')}),
k AS (SELECT count(DISTINCT label) < 2 AS rep FROM l)
SELECT Student_ID,
  (CASE WHEN rep AND Quiz_Score_Avg > 70 AND NOT isnan(Quiz_Score_Avg) THEN 1 ELSE label END)::INTEGER AS label,
  rep AS repaired
FROM l, k
"""


def parse_enrolment_date_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parsed enrolment date and whether it was ok, missing or invalid; rows per status are written too."""
    parsed = materialize(feat.with_parsed_date(read_current(spark, data_dir)).select(KEY, "enrollment_date", "status"))
    counts = parsed.groupBy("status").count()
    counts.write.mode("overwrite").parquet(f"{out or run_dir(spark, 'dates')}/date_status")
    return parsed


def _parsed_sql() -> str:
    return f"""
SELECT Student_ID, Enrollment_Date AS raw,
  CASE WHEN regexp_full_match(Enrollment_Date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
       THEN try_strptime(Enrollment_Date, '%d-%m-%Y')::DATE END AS enrollment_date
FROM ({CURRENT_SQL})"""


PARSE_ENROLMENT_DATE_SQL = f"""
SELECT Student_ID, enrollment_date,
  CASE WHEN raw IS NULL OR raw IN ({_TOKENS_SQL}) THEN 'missing'
       WHEN enrollment_date IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM ({_parsed_sql()})
"""


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment month, weekday (Monday 0) and quarter."""
    df = feat.with_calendar(feat.with_parsed_date(read_current(spark, data_dir)))
    return df.select(KEY, *CALENDAR_FEATURES)


CALENDAR_FEATURES_SQL = f"""
SELECT Student_ID, month(enrollment_date)::INTEGER AS Enrollment_Month,
  (isodow(enrollment_date) - 1)::INTEGER AS Enrollment_DayOfWeek,
  quarter(enrollment_date)::INTEGER AS Enrollment_Quarter
FROM ({_parsed_sql()})
"""


def days_since_enrolment_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Days from each enrolment to the table's latest enrolment date.

    The date is kept under ``out``; a later run with the same folder measures against it.
    """
    parsed = feat.with_parsed_date(read_current(spark, data_dir))
    path = f"{out or run_dir(spark, 'days_since')}/anchor"
    latest = stored_state(spark, path, "anchor date", lambda: parsed.agg(F.max("enrollment_date").alias("anchor")))
    return feat.DateAnchor(latest.first()["anchor"]).transform(parsed).select(KEY, "anchor", "Days_Since_Enrollment")


DAYS_SINCE_ENROLMENT_SQL = f"""
WITH p AS ({_parsed_sql()}), a AS (SELECT max(enrollment_date) AS anchor FROM p)
SELECT Student_ID, anchor, (anchor - enrollment_date)::INTEGER AS Days_Since_Enrollment FROM p, a
"""


def engagement_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment completion rate, activity score and quiz engagement."""
    return feat.with_engagement(read_current(spark, data_dir)).select(
        KEY, "Assignment_Completion_Rate", "Activity_Score", "Quiz_Engagement"
    )


def _fin(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN NULL ELSE {expr} END)"


def _nz(c: str) -> str:
    return f"(CASE WHEN {c}::DOUBLE = 0 THEN 1.0 ELSE {c}::DOUBLE END)"


ENGAGEMENT_FEATURES_SQL = f"""
SELECT Student_ID,
  {_fin('Assignments_Submitted::DOUBLE / nullif(Assignments_Submitted::DOUBLE + Assignments_Missed::DOUBLE, 0) * 100')} AS Assignment_Completion_Rate,
  {_fin('Login_Frequency::DOUBLE * Average_Session_Duration_Min::DOUBLE * Video_Completion_Rate / 100')} AS Activity_Score,
  {_fin('Quiz_Attempts::DOUBLE * Quiz_Score_Avg')} AS Quiz_Engagement
FROM ({CURRENT_SQL})
"""


def resource_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per login and per course day, zero denominators counted as one."""
    return feat.with_resource(read_current(spark, data_dir)).select(KEY, "Hours_Per_Session", "Usage_Intensity")


RESOURCE_FEATURES_SQL = f"""
SELECT Student_ID,
  {_fin(f"Time_Spent_Hours / {_nz('Login_Frequency')}")} AS Hours_Per_Session,
  {_fin(f"Time_Spent_Hours / {_nz('Course_Duration_Days')}")} AS Usage_Intensity
FROM ({CURRENT_SQL})
"""


def interaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social engagement and notification response rate."""
    return feat.with_interaction(read_current(spark, data_dir)).select(
        KEY, "Social_Engagement", "Notification_Response_Rate"
    )


INTERACTION_FEATURES_SQL = f"""
SELECT Student_ID,
  {_fin('Discussion_Participation::DOUBLE * Peer_Interaction_Score')} AS Social_Engagement,
  {_fin(f"Reminder_Emails_Clicked::DOUBLE / {_nz('Notifications_Checked')}")} AS Notification_Response_Rate
FROM ({CURRENT_SQL})
"""


def derived_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven derived features in one pass over the current enrolments."""
    return feat.with_derived_features(read_current(spark, data_dir)).select(KEY, *DERIVED_FEATURES)


def course_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: current enrolments, completion rate among labelled rows and mean finite grades.

    One partial aggregate keyed by course; a course holding a large share of
    the rows is combined map-side before the shuffle.
    """
    current = feat.with_label(read_current(spark, data_dir))
    return current.groupBy("Course_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        F.count("label").cast("bigint").alias("labelled"),
        F.avg(F.col("label").cast("double")).alias("completion_rate"),
        *[F.avg(finite_or_null(t)).alias(f"mean_{t}") for t in TARGETS],
    )


COURSE_OUTCOMES_SQL = f"""
WITH c AS ({MAP_COMPLETION_LABEL_SQL.replace('SELECT Student_ID, Completed,', 'SELECT Student_ID, Course_ID, Project_Grade, Quiz_Score_Avg, Progress_Percentage, Satisfaction_Rating,')})
SELECT Course_ID, count(*)::BIGINT AS enrolments, count(label)::BIGINT AS labelled, avg(label::DOUBLE) AS completion_rate,
  avg(CASE WHEN isfinite(Project_Grade) THEN Project_Grade END) AS mean_Project_Grade,
  avg(CASE WHEN isfinite(Quiz_Score_Avg) THEN Quiz_Score_Avg END) AS mean_Quiz_Score_Avg,
  avg(CASE WHEN isfinite(Progress_Percentage) THEN Progress_Percentage END) AS mean_Progress_Percentage,
  avg(CASE WHEN isfinite(Satisfaction_Rating) THEN Satisfaction_Rating END) AS mean_Satisfaction_Rating
FROM c GROUP BY 1
"""


def target_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every numeric and derived feature with every outcome; a value near 1 hints at a leak."""
    rows = feat.with_label(feat.with_derived_features(read_current(spark, data_dir)), out="label")
    outcomes = {**{t: F.col(t) for t in TARGETS}, "Completed": F.col("label")}
    return correlations(rows, NUMERIC_FEATURES + DERIVED_FEATURES, outcomes)
