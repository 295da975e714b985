"""Current table merged on read, corrected values, correlations with outcomes, and files with line breaks in fields."""

import math

import numpy as np
import pytest
from comparison import assert_same
from pyspark.sql import functions as F

from learnlytics.operators import current
from learnlytics.operators.current import SLOTS, WHOLE_EVERY, corrections, read_upserted, upsert
from learnlytics.operators.profile import correlations
from learnlytics.plans import features as fp
from learnlytics.plans.ingest import import_enrolment_files
from learnlytics.schema import DERIVED_FEATURES, EXPORT_COLUMNS, NUMERIC_FEATURES

VERSIONS = "id string, version int, value string"


def test_batches_add_their_rows_and_readers_see_one_per_key(spark, tmp_path):
    out, want = str(tmp_path / "table"), {}
    for batch in range(SLOTS + 3):
        rows = [(f"k{i}", batch, f"{batch}-{i}") for i in (batch, batch + 1, 0)]
        rows.append(("k1", -1, "an old version, delivered late"))
        want |= {k: v for k, _, v in rows[:3]}
        upsert(spark.createDataFrame(rows, VERSIONS), out, "id", "version", batch)
        added = spark.read.parquet(f"{out}/slot={batch % SLOTS}").count()
        assert added == (len(want) if batch % WHOLE_EVERY == WHOLE_EVERY - 1 else len({k for k, *_ in rows}))
        if batch % 5 == 2 or batch % WHOLE_EVERY > 5:
            assert {r["id"]: r["value"] for r in read_upserted(spark, out, "id", "version").collect()} == want


def test_a_batch_that_stops_halfway_is_repeated(spark, tmp_path):
    out = str(tmp_path / "table")
    for batch in range(WHOLE_EVERY - 1):
        upsert(spark.createDataFrame([(f"k{batch}", batch, "x")], VERSIONS), out, "id", "version", batch)
    last = spark.createDataFrame([("k0", 99, "new")], VERSIONS)
    # A writing of the whole table that left a part of its rows.
    partial = last.withColumn("_batch", F.lit(WHOLE_EVERY - 1))
    partial.write.parquet(f"{out}/slot={WHOLE_EVERY - 1}")
    assert read_upserted(spark, out, "id", "version").count() == WHOLE_EVERY - 1
    upsert(last, out, "id", "version", WHOLE_EVERY - 1)
    found = {r["id"]: r["value"] for r in read_upserted(spark, out, "id", "version").collect()}
    assert found == {"k0": "new", **{f"k{i}": "x" for i in range(1, WHOLE_EVERY - 1)}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    found = fp.enrolment_corrections_job(spark, data)
    assert found.count() > 0
    assert_same(found, data, fp.ENROLMENT_CORRECTIONS_SQL)


def test_corrections_tell_null_nan_and_case_apart(spark):
    nan = float("nan")
    rows = [("a", 1, "x", 1.0), ("a", 2, "X", nan), ("a", 2, "X", nan), ("a", 3, "X", nan), ("a", 4, None, None), ("b", 1, "y", 2.0)]
    found = corrections(spark.createDataFrame(rows, "id string, version int, name string, size double"), "id", "version", ["name", "size"])
    got = {(r["version"], r["column"]): tuple(r)[3:] for r in found.collect()}
    assert got.keys() == {(2, "name"), (2, "size"), (4, "name"), (4, "size")}
    assert got[2, "name"] == ("x", "X", None, None) and got[4, "name"] == ("X", None, None, None)
    assert got[2, "size"][2] == 1.0 and math.isnan(got[2, "size"][3]) and got[4, "size"][3] is None


def test_correlations_equal_numpy(spark, sf001):
    found = {(r["feature"], r["outcome"]): r for r in fp.target_correlations_job(spark, sf001).collect()}
    assert len(found) == 5 * len(NUMERIC_FEATURES + DERIVED_FEATURES)
    rows = fp.read_current(spark, sf001).select("Time_Spent_Hours", "Login_Frequency", "Project_Grade").toPandas().astype(float)
    for feature in ("Time_Spent_Hours", "Login_Frequency"):
        pair = rows[[feature, "Project_Grade"]].replace([np.inf, -np.inf], np.nan).dropna()
        one = found[feature, "Project_Grade"]
        assert one["n"] == len(pair)
        assert one["correlation"] == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)


def test_correlations_of_few_and_constant_values(spark):
    inf = float("inf")
    rows = [(1.0, 2.0, 0.1, None), (2.0, 1.0, 0.1, 5.0), (3.0, 3.0, 0.1, None), (inf, 9.0, 0.1, inf)]
    table = spark.createDataFrame(rows, "x double, y double, same double, one double")
    found = correlations(table, ["x", "same", "one"], {"y": F.col("y")}).collect()
    assert {r["feature"]: (r["n"], r["correlation"]) for r in found} == {
        "x": (3, pytest.approx(0.5)), "same": (4, None), "one": (1, None)
    }


def test_import_keeps_records_with_line_breaks_together(spark, tmp_path):
    record = dict.fromkeys(EXPORT_COLUMNS, "")
    # Made-up students.
    first = record | {"Student_ID": "S1", "Name": '"Ann\n""B"",\r\nC "', "Login_Frequency": "7", "City": '"NA"', "Project_Grade": "inf"}
    second = record | {"Student_ID": "S2", "Name": " Bo", "Project_Grade": "1.5", "Quiz_Score_Avg": "NaN"}
    (tmp_path / "files").mkdir()
    for n, one in enumerate([first, second]):
        text = ",".join(EXPORT_COLUMNS) + "\n" + ",".join(one.values()) + "\n"
        (tmp_path / "files" / f"{n}.csv").write_bytes(text.encode())
    found = {r["Student_ID"]: r for r in import_enrolment_files(spark, str(tmp_path / "files")).collect()}
    assert found["S1"]["Name"] == 'Ann\n"B",\r\nC ' and found["S2"]["Name"] == " Bo"
    assert (found["S1"]["Login_Frequency"], found["S1"]["City"], found["S1"]["Project_Grade"]) == (7, None, math.inf)
    assert (found["S2"]["Project_Grade"], found["S2"]["Quiz_Score_Avg"], found["S2"]["City"]) == (1.5, None, None)
    (tmp_path / "empty").mkdir()
    for missing in ("none", "empty"):
        with pytest.raises(FileNotFoundError, match=missing):
            import_enrolment_files(spark, str(tmp_path / missing))


def test_tasks_of_a_merge_follow_the_size_of_the_table(spark, tmp_path, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.range(1000).selectExpr("concat('S', id % 500) AS id", "id AS version").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert current.dealt_by_key(rows, "id") is rows
    monkeypatch.setattr(current, "TASK_ROWS", 20)
    dealt = current.dealt_by_key(rows, "id")
    latest = current.latest_per_key(dealt, "id", "version")
    assert latest.rdd.getNumPartitions() == 50 > usual
    assert sorted(r["version"] for r in latest.collect()) == list(range(500, 1000))
