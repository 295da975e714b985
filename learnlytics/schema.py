"""Column vocabulary of the course-enrolment tables.

The enrolment export has 33 columns in a fixed order; the landed table adds
two landing columns. Every operator in the library takes column names as
arguments; these lists are the defaults used by the enrolment jobs.
"""

from __future__ import annotations

# Text that stands for a missing value in the exports, compared exactly:
# the empty string, then the spreadsheet and library spellings of "no value".
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# The 33 columns of an enrolment export, in file order.
EXPORT_COLUMNS = [
    "Student_ID",
    "Name",
    "Gender",
    "Education_Level",
    "Employment_Status",
    "City",
    "Device_Type",
    "Internet_Connection_Quality",
    "Course_ID",
    "Course_Name",
    "Category",
    "Course_Level",
    "Course_Duration_Days",
    "Enrollment_Date",
    "Payment_Mode",
    "Fee_Paid",
    "Discount_Used",
    "Login_Frequency",
    "Average_Session_Duration_Min",
    "Video_Completion_Rate",
    "Discussion_Participation",
    "Time_Spent_Hours",
    "Notifications_Checked",
    "Reminder_Emails_Clicked",
    "Peer_Interaction_Score",
    "Assignments_Submitted",
    "Assignments_Missed",
    "Quiz_Attempts",
    "Quiz_Score_Avg",
    "Project_Grade",
    "Progress_Percentage",
    "Satisfaction_Rating",
    "Completed",
]

LANDING_COLUMNS = ["source_file", "ingested_at"]
ENROLMENT_COLUMNS = EXPORT_COLUMNS + LANDING_COLUMNS

# Whole-number counts (bigint) and real-valued measures (double), in table order.
COUNT_COLUMNS = [
    "Course_Duration_Days",
    "Login_Frequency",
    "Average_Session_Duration_Min",
    "Discussion_Participation",
    "Notifications_Checked",
    "Reminder_Emails_Clicked",
    "Assignments_Submitted",
    "Assignments_Missed",
    "Quiz_Attempts",
]
DOUBLE_COLUMNS = [
    "Video_Completion_Rate",
    "Time_Spent_Hours",
    "Peer_Interaction_Score",
    "Quiz_Score_Avg",
    "Project_Grade",
    "Progress_Percentage",
    "Satisfaction_Rating",
]
NUMERIC_COLUMNS = [c for c in EXPORT_COLUMNS if c in COUNT_COLUMNS or c in DOUBLE_COLUMNS]

# Regression targets in the order models report them.
TARGETS = ["Project_Grade", "Quiz_Score_Avg", "Progress_Percentage", "Satisfaction_Rating"]
LABEL = "Completed"
ID_COLUMNS = ["Student_ID", "Name"]
KEY = "Student_ID"
DATE_COLUMN = "Enrollment_Date"

# The twelve numeric inputs: every number that is not a target, in table order.
NUMERIC_FEATURES = [c for c in NUMERIC_COLUMNS if c not in TARGETS]

# Text columns that can be encoded as model inputs.
CATEGORICAL_COLUMNS = [
    c
    for c in EXPORT_COLUMNS
    if c not in COUNT_COLUMNS + DOUBLE_COLUMNS + ID_COLUMNS + [LABEL, DATE_COLUMN]
]

# Text columns filled by the mode imputer: the name, the label and the categories.
MODE_COLUMNS = ["Name"] + CATEGORICAL_COLUMNS + [LABEL]

CALENDAR_FEATURES = ["Enrollment_Month", "Enrollment_DayOfWeek", "Enrollment_Quarter"]
DERIVED_FEATURES = CALENDAR_FEATURES + [
    "Days_Since_Enrollment",
    "Assignment_Completion_Rate",
    "Activity_Score",
    "Quiz_Engagement",
    "Hours_Per_Session",
    "Usage_Intensity",
    "Social_Engagement",
    "Notification_Response_Rate",
]

LABEL_MAP = {"Completed": 1, "Not Completed": 0}
MAX_ONEHOT_LEVELS = 10
SEED = 42
