import contextlib
import io

import pytest

from learnlytics.__main__ import jobs, main


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["--list"])
    listed = {line.split()[0] for line in out.getvalue().splitlines() if line.strip()}
    assert listed == set(jobs())
    assert {"group_counts", "prepare_enrolments", "run_experiment", "stream_current_enrolments"} <= listed
    target = str(tmp_path / "counts")
    main(["group_counts", f"{data_root}/sf0.001", "--out", target])
    written = spark.read.parquet(target)
    assert written.columns == ["Category", "Course_Name", "is_total", "count"]
    assert written.where("is_total").count() == 1


def test_cli_continues_from_a_work_folder(spark, data_root, tmp_path):
    run = ["stream_confusion_matrix", f"{data_root}/sf0.001", "--work", str(tmp_path / "work"), "--out"]
    for name in ("first", "second"):
        main([*run, str(tmp_path / name)])
    first, second = (spark.read.parquet(str(tmp_path / name)) for name in ("first", "second"))
    assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    with pytest.raises(SystemExit):
        main(["group_counts", f"{data_root}/sf0.001", "--work", str(tmp_path / "work")])
