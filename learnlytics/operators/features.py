"""Row-level enrolment features: labels, dates and the eleven derived columns.

Only ``DateAnchor`` needs state from the whole table (the latest date); it is
one aggregate kept as fitted state so that later data is measured against the
same anchor. Everything else is a projection that stays in whole-stage code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import features as fx
from learnlytics.functions.missing import finite_or_null
from learnlytics.schema import DATE_COLUMN, DOUBLE_COLUMNS, LABEL, LABEL_MAP


def null_non_finite(df: DataFrame, columns=DOUBLE_COLUMNS) -> DataFrame:
    """NaN and infinities become null in ``columns``; other values are unchanged."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def with_label(df: DataFrame, source: str = LABEL, out: str = "label", mapping=LABEL_MAP) -> DataFrame:
    """Add an integer label from exact text matches; anything else is null."""
    return df.withColumn(out, fx.label_from_text(source, mapping))


def repair_label(df: DataFrame, label: str = "label", score: str = "Quiz_Score_Avg", cut: float = 70.0) -> DataFrame:
    """When ``label`` has fewer than two classes, set it to 1 where ``score > cut``.

    The class count is one aggregate; ``repaired`` records whether the rule
    was applied, the same on every row.
    """
    n_classes = df.agg(F.count_distinct(label).alias("n")).first()["n"]
    repaired = n_classes < 2
    out = df
    if repaired:
        s = F.col(score)
        hit = s.isNotNull() & ~F.isnan(s) & (s > F.lit(cut))
        out = out.withColumn(label, F.when(hit, F.lit(1)).otherwise(F.col(label)).cast("int"))
    return out.withColumn("repaired", F.lit(repaired))


def with_parsed_date(df: DataFrame, source: str = DATE_COLUMN) -> DataFrame:
    """Add ``enrollment_date`` (null unless a real ``d-M-yyyy`` date) and ``status``."""
    return df.withColumns(
        {"enrollment_date": fx.parse_day_month_year(source), "status": fx.date_status(source)}
    )


def with_calendar(df: DataFrame, date: str = "enrollment_date") -> DataFrame:
    return df.withColumns(
        {
            "Enrollment_Month": fx.month(date),
            "Enrollment_DayOfWeek": fx.weekday_monday0(date),
            "Enrollment_Quarter": fx.quarter(date),
        }
    )


@dataclass
class DateAnchor:
    """Fitted state: the latest date seen when fitting."""

    anchor: dt.date | None

    @classmethod
    def fit(cls, df: DataFrame, date: str = "enrollment_date") -> DateAnchor:
        return cls(df.agg(F.max(date).alias("a")).first()["a"])

    def transform(self, df: DataFrame, date: str = "enrollment_date") -> DataFrame:
        anchor = F.lit(self.anchor).cast("date")
        return df.withColumns(
            {"anchor": anchor, "Days_Since_Enrollment": fx.days_between(anchor, date)}
        )


def with_engagement(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "Assignment_Completion_Rate": fx.completion_rate("Assignments_Submitted", "Assignments_Missed"),
            "Activity_Score": fx.product(
                "Login_Frequency", "Average_Session_Duration_Min", "Video_Completion_Rate", divide_by=100.0
            ),
            "Quiz_Engagement": fx.product("Quiz_Attempts", "Quiz_Score_Avg"),
        }
    )


def with_resource(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "Hours_Per_Session": fx.guarded_ratio("Time_Spent_Hours", "Login_Frequency"),
            "Usage_Intensity": fx.guarded_ratio("Time_Spent_Hours", "Course_Duration_Days"),
        }
    )


def with_interaction(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "Social_Engagement": fx.product("Discussion_Participation", "Peer_Interaction_Score"),
            "Notification_Response_Rate": fx.guarded_ratio("Reminder_Emails_Clicked", "Notifications_Checked"),
        }
    )


def with_derived_features(df: DataFrame, anchor: DateAnchor | None = None) -> DataFrame:
    """All eleven derived features in one projection (the anchor is fitted when not given)."""
    parsed = with_parsed_date(df)
    if anchor is None:
        anchor = DateAnchor.fit(parsed)
    out = anchor.transform(with_calendar(parsed))
    return with_interaction(with_resource(with_engagement(out)))
