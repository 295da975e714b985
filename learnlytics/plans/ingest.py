"""Jobs over landed CSV export lines: typed ingest with quarantine, and exploration."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from learnlytics.operators import profile
from learnlytics.schema import COUNT_COLUMNS, DOUBLE_COLUMNS, EXPORT_COLUMNS
from learnlytics.session import run_dir
from learnlytics.sources.csv_files import read_csv
from learnlytics.sources.csv_lines import accepted_records, parse_lines
from learnlytics.sources.tables import read_if_written

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export lines with the declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/enrolment_lines.parquet")


LOG_SCHEMA = "file_name string, batch string"


def log_files(parsed: DataFrame, out: str, batch: str) -> None:
    """Name the files of ``parsed`` as finished, in one file that appears as a whole or not at all."""
    files = parsed.select("file_name").distinct().withColumn("batch", F.lit(batch))
    files.coalesce(1).write.mode("append").parquet(f"{out}/log")


def ingest(lines: DataFrame, out: str) -> DataFrame:
    """Parse the lines of files that ``out`` doesn't hold yet, add them to it and return all its parsed lines.

    Accepted records and quarantined lines are partitions of one table, and
    each run adds a batch. A file is finished, and its lines are read, only
    once the log names it. So a run may stop anywhere: what it wrote without
    logging it is never read, and the next run takes those files again.
    """
    spark, batch = lines.sparkSession, uuid.uuid4().hex
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    # Accepted records hold everything in their fields.
    parsed = parse_lines(lines).withColumns({"line": F.when(F.col("reason").isNotNull(), F.col("line")), "status": status})
    finished = read_if_written(spark, f"{out}/log", LOG_SCHEMA).select("file_name")
    added = f"{out}/records/batch={batch}"
    parsed.join(finished, "file_name", "left_anti").write.partitionBy("status").parquet(added)
    added_rows = spark.read.schema(parsed.schema).parquet(added)
    if not added_rows.isEmpty():
        log_files(added_rows, out, batch)
    schema = StructType([*parsed.schema.fields, StructField("batch", StringType())])
    logged = read_if_written(spark, f"{out}/log", LOG_SCHEMA).select("batch").distinct()
    return spark.read.schema(schema).parquet(f"{out}/records").join(logged, "batch", "left_semi").select(parsed.columns)


def ingest_enrolment_csv_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed enrolment records from landed CSV lines; malformed lines are quarantined."""
    parsed = ingest(read_lines(spark, data_dir), f"{out or run_dir(spark, 'ingest')}/lines")
    return accepted_records(parsed.where("status = 'accepted'"))


def import_enrolment_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed enrolment records from whole CSV export files; a record may span several lines.

    Raises when there are no files at ``path`` or a column is missing in them.
    """
    kinds = {**dict.fromkeys(COUNT_COLUMNS, "bigint"), **dict.fromkeys(DOUBLE_COLUMNS, "double")}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in EXPORT_COLUMNS)
    try:
        records = read_csv(spark, path, schema, multi_line=True)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no enrolment files at {path}") from error
    missing = [c for c in EXPORT_COLUMNS if c not in records.columns]
    if missing:
        raise ValueError(f"enrolment files at {path} lack {', '.join(missing)}")
    return records.select(EXPORT_COLUMNS)


def explore_enrolments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration of a landed export: profile, type counts and value counts written; group counts returned."""
    out = run_dir(spark, "explore")
    records = ingest_enrolment_csv_job(spark, data_dir, out).drop("file_name", "line_no")
    profile.column_profile(records).write.mode("overwrite").parquet(f"{out}/column_profile")
    profile.type_distribution(records).write.mode("overwrite").parquet(f"{out}/type_distribution")
    profile.value_counts(records, ["Course_Name", "Category"]).write.mode("overwrite").parquet(f"{out}/value_counts")
    return profile.group_counts(records, ["Category", "Course_Name"])
