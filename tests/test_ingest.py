import csv
import io
import math
import os

import pytest
from pyspark.sql import functions as F

from learnlytics.plans import ingest as ip
from learnlytics.schema import COUNT_COLUMNS, DOUBLE_COLUMNS, EXPORT_COLUMNS, NULL_TOKENS
from learnlytics.sources.csv_lines import accepted_records, parse_lines


def _python_csv_parse(line):
    """Brute-force parser with Python's csv module, following the same rules."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or text == ",".join(EXPORT_COLUMNS):
        return "skip"
    if text.count('"') % 2:
        return None
    try:
        rows = list(csv.reader(io.StringIO(text), strict=True))
    except csv.Error:
        return None
    if len(rows) != 1 or len(rows[0]) != 33:
        return None
    out = []
    for c, f in zip(EXPORT_COLUMNS, rows[0]):
        v = None if f in NULL_TOKENS else f
        if v is not None and c in COUNT_COLUMNS:
            if not v.lstrip("+-").isdigit() or v[0] in "+-" and not v[1:].isdigit():
                return None
            v = int(v)
        elif v is not None and c in DOUBLE_COLUMNS:
            low = v.lower()
            if low in ("inf", "+inf", "infinity", "+infinity"):
                v = math.inf
            elif low in ("-inf", "-infinity"):
                v = -math.inf
            else:
                try:
                    v = float(v)
                except ValueError:
                    return None
                if "_" in f or f.strip() != f:
                    return None
        out.append(v)
    return out


def test_ingest_matches_python_csv(spark, sf001):
    lines = ip.read_lines(spark, sf001)
    got = {
        (r["file_name"], r["line_no"]): [r[c] for c in EXPORT_COLUMNS]
        for r in accepted_records(parse_lines(lines)).collect()
    }
    want = {}
    for r in lines.collect():
        p = _python_csv_parse(r["line"])
        if p not in ("skip", None):
            want[(r["file_name"], r["line_no"])] = p
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_quarantine_edge_cases(spark):
    header = ",".join(EXPORT_COLUMNS)
    # Made-up export lines for the test, including deliberately broken ones.
    good = ",".join(["STU1", '"Doe, ""Jo"""'] + ["x"] * 10 + ["5", "01-01-2024", "p", "Yes", "No"] + ["1", "2", "inf", "3", "-inf", "4", "5", "NaN", "6", "7", "8", "9.5", "1e2", "", "NA", "Completed"])
    rows = [
        ("f", 1, header),
        ("f", 2, good + "\r"),
        ("f", 3, good + ",extra"),
        ("f", 4, '"unclosed,' + good),
        ("f", 5, good.replace(",5,01-01", ",twelve,01-01")),
        ("f", 6, ""),
        ("f", 7, header),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert set(parsed) == {2, 3, 4, 5}
    ok = parsed[2]
    assert ok["reason"] is None and ok["Name"] == 'Doe, "Jo"'
    assert ok["Video_Completion_Rate"] == math.inf and ok["Peer_Interaction_Score"] is None
    assert ok["Time_Spent_Hours"] == -math.inf and ok["Progress_Percentage"] is None
    assert parsed[3]["reason"].startswith("expected 33")
    assert parsed[4]["reason"] is not None
    assert "Course_Duration_Days" in parsed[5]["reason"]


def test_explore_counts_sum(spark, sf001):
    rows = ip.explore_enrolments_job(spark, sf001).collect()
    total = [r["count"] for r in rows if r["is_total"]]
    assert total == [sum(r["count"] for r in rows if not r["is_total"])]


def test_a_run_that_stops_while_it_commits_loses_and_repeats_nothing(spark, sf001, tmp_path, monkeypatch):
    lines = ip.read_lines(spark, sf001)
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    out = str(tmp_path / "ingest")
    ip.ingest(lines.where(F.col("file_name").isin(files[:2])), out)

    def stop(parsed, *_):
        # Half of the batch's files have reached their place when the run stops.
        for path in parsed.inputFiles()[::2]:
            os.remove(path.removeprefix("file://"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ip, "log_files", stop)
        ip.ingest(lines, out)
    for _ in range(2):
        found = ip.ingest(lines, out)
        expected = parse_lines(lines)
        assert found.count() == expected.count()
        keys = ["file_name", "line_no", "reason", "Student_ID"]
        assert found.select(*keys).exceptAll(expected.select(*keys)).isEmpty()
