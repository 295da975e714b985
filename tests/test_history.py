import pytest
from comparison import assert_same

from learnlytics.plans import history as hp


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_history_jobs_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same(hp.clean_training_history_job(spark, d), d, hp.CLEAN_TRAINING_HISTORY_SQL)
    assert_same(hp.best_epoch_per_run_job(spark, d), d, hp.BEST_EPOCH_PER_RUN_SQL)
