import tempfile

import pytest
from pyspark.sql import functions as F

from learnlytics.operators.current import read_upserted
from learnlytics.plans import evaluation as evp
from learnlytics.plans import features as fp
from learnlytics.plans import history as hp
from learnlytics.plans import ingest as ip
from learnlytics.streaming import jobs as sj
from learnlytics.streaming.core import table_stream


def _same(a, b):
    cols = a.columns
    def norm(r):
        # Matrix products round differently in batches of other sizes.
        return tuple(("NaN" if x != x else round(x, 9)) if isinstance(x, float) else x for x in r)

    key = lambda r: tuple((x is None, str(x)) for x in r)
    left = sorted((norm(r) for r in a.collect()), key=key)
    right = sorted((norm(r) for r in b.select(*cols).collect()), key=key)
    assert left == right


def test_stream_current_equals_batch(spark, sf001):
    _same(sj.stream_current_enrolments_job(spark, sf001), fp.current_enrolments_job(spark, sf001))


def test_stream_current_survives_restart(spark, sf001):
    enrol = spark.read.parquet(f"{sf001}/enrolments.parquet")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    ordered = enrol.withColumn("_t", F.unix_micros("ingested_at"))
    mid = ordered.approxQuantile("_t", [0.6], 0.0)[0]
    ordered.where(F.col("_t") <= mid).drop("_t").coalesce(1).write.mode("append").parquet(f"{src}/enrolments.parquet")
    schema = enrol.schema
    ck = f"{out}/_checkpoint"
    sj.current_enrolments_stream(table_stream(spark, src, "enrolments", schema), f"{out}/table", ck)
    first = read_upserted(spark, f"{out}/table", "Student_ID", "ingested_at").count()
    # Late and re-delivered rows arrive after the stop: the rest, plus copies of early rows.
    rest = ordered.where(F.col("_t") > mid).drop("_t")
    rest.unionByName(enrol.limit(100)).coalesce(1).write.mode("append").parquet(f"{src}/enrolments.parquet")
    sj.current_enrolments_stream(table_stream(spark, src, "enrolments", schema), f"{out}/table", ck)
    sj.current_enrolments_stream(table_stream(spark, src, "enrolments", schema), f"{out}/table", ck)
    final = read_upserted(spark, f"{out}/table", "Student_ID", "ingested_at")
    assert first <= final.count() == final.select("Student_ID").distinct().count()
    _same(final, fp.current_enrolments_job(spark, sf001))


def test_stream_confusion_and_monitor_equal_batch(spark, sf001):
    _same(sj.stream_confusion_matrix_job(spark, sf001), evp.confusion_matrix_job(spark, sf001))
    _same(sj.stream_training_monitor_job(spark, sf001), hp.best_epoch_per_run_job(spark, sf001))


def test_stream_monitor_on_odd_rows(spark, odd):
    _same(sj.stream_training_monitor_job(spark, odd), hp.best_epoch_per_run_job(spark, odd))


def test_stream_daily_counts(spark, sf001):
    got = sj.stream_course_daily_enrolments_job(spark, sf001)
    enrol = spark.read.parquet(f"{sf001}/enrolments.parquet").dropDuplicates(["Student_ID", "ingested_at"])
    want = enrol.groupBy("Course_ID", sj.utc_day("ingested_at").alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("enrolments"))
    _same(got, want)
    total = got.agg(F.sum("enrolments")).first()[0]
    assert total == enrol.count()


def test_stream_ingest_equals_batch(spark, sf001):
    _same(sj.stream_ingest_enrolment_csv_job(spark, sf001), ip.ingest_enrolment_csv_job(spark, sf001))


def test_stream_scores_once_per_version(spark, sf001):
    got = sj.stream_score_enrolments_job(spark, sf001)
    enrol = spark.read.parquet(f"{sf001}/enrolments.parquet")
    assert got.count() == enrol.select("Student_ID", "ingested_at").distinct().count()
    assert got.where("probability IS NOT NULL AND prediction != CAST(probability > 0.5 AS INT)").count() == 0


def test_daily_counts_with_a_redelivery_horizon(spark, sf001):
    out = tempfile.mkdtemp(prefix="daily-")
    schema = spark.read.parquet(f"{sf001}/enrolments.parquet").schema
    stream = table_stream(spark, sf001, "enrolments", schema).select("Student_ID", "Course_ID", "ingested_at")
    sj.course_daily_stream(stream, f"{out}/table", f"{out}/_checkpoint", redelivery_horizon="3650 days")
    got = sj.latest_by_batch(spark.read.parquet(f"{out}/table"), ["Course_ID", "day"]).select(
        "Course_ID", "day", F.col("enrolments").cast("bigint")
    )
    _same(got, sj.stream_course_daily_enrolments_job(spark, sf001))


@pytest.mark.parametrize(
    "table, job, batch",
    [
        ("enrolments", sj.stream_current_enrolments_job, fp.current_enrolments_job),
        ("enrolments", sj.stream_course_daily_enrolments_job, None),
        ("enrolments", sj.stream_score_enrolments_job, None),
        ("enrolment_lines", sj.stream_ingest_enrolment_csv_job, ip.ingest_enrolment_csv_job),
        ("training_epochs", sj.stream_training_monitor_job, hp.best_epoch_per_run_job),
        ("completion_scores", sj.stream_confusion_matrix_job, evp.confusion_matrix_job),
        ("enrolment_lines", ip.ingest_enrolment_csv_job, None),
    ],
)
def test_jobs_continue_with_new_files_of_a_table(spark, data_root, tmp_path, table, job, batch):
    # The smallest folder has a single export file.
    whole = f"{data_root}/sf0.01" if table == "enrolment_lines" else f"{data_root}/sf0.001"
    data_dir, out = str(tmp_path / "data"), str(tmp_path / "out")
    for other in ("models", "model_weights"):
        spark.read.parquet(f"{whole}/{other}.parquet").write.parquet(f"{data_dir}/{other}.parquet")
    rows = spark.read.parquet(f"{whole}/{table}.parquet")
    # Rows of one export file arrive together.
    half = F.xxhash64("file_name" if table == "enrolment_lines" else rows.columns[0]) % 2 == 0
    rows.where(half).repartition(3).write.parquet(f"{data_dir}/{table}.parquet")
    first = job(spark, data_dir, out=out).count()
    rows.where(~half).repartition(2).write.mode("append").parquet(f"{data_dir}/{table}.parquet")
    job(spark, data_dir, out=out)
    final = job(spark, data_dir, out=out)
    assert 0 < first < final.count()
    _same(final, (batch or job)(spark, whole))
