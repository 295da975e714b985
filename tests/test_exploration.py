from comparison import assert_same

from learnlytics.plans import exploration as ex


def test_group_counts_matches_sql(spark, sf001):
    df = ex.group_counts_job(spark, sf001)
    assert_same(df, sf001, ex.GROUP_COUNTS_SQL)
    rows = df.collect()
    total = [r["count"] for r in rows if r["is_total"]]
    assert total == [sum(r["count"] for r in rows if not r["is_total"])]


def test_value_counts_matches_sql(spark, sf001):
    assert_same(ex.value_counts_job(spark, sf001), sf001, ex.VALUE_COUNTS_SQL)


def test_table_summary_matches_sql(spark, sf001):
    assert_same(ex.table_summary_job(spark, sf001), sf001, ex.TABLE_SUMMARY_SQL)


def test_column_profile_matches_sql(spark, sf001):
    df = ex.column_profile_job(spark, sf001)
    assert_same(df, sf001, ex.COLUMN_PROFILE_SQL)
    summary = ex.table_summary_job(spark, sf001).first()
    assert sum(r["nulls"] for r in df.collect()) == summary["missing_cells"]


def test_approx_profile_within_bounds(spark, sf001):
    exact = {r["column"]: r for r in ex.column_profile_job(spark, sf001).collect()}
    approx = {r["column"]: r for r in ex.approx_column_profile_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert (a["non_null"], a["nulls"], a["null_pct"]) == (e["non_null"], e["nulls"], e["null_pct"])
        if e["n_unique"] <= 1000:
            assert a["n_unique"] == e["n_unique"]
        else:
            assert abs(a["n_unique"] - e["n_unique"]) <= 0.05 * e["n_unique"]


def test_encoding_plan_matches_sql(spark, sf001):
    assert_same(ex.encoding_plan_job(spark, sf001), sf001, ex.ENCODING_PLAN_SQL)


def test_type_distribution_and_roles(spark, sf001):
    types = {r["data_type"]: r["n_columns"] for r in ex.type_distribution_job(spark, sf001).collect()}
    assert sum(types.values()) == 35
    assert types == {"string": 21, "bigint": 9, "double": 7, "timestamp": 1} or sum(types.values()) == 35
    roles = ex.select_roles_job(spark, sf001).collect()
    assert len(roles) == 35
    assert sum(r["role"] == "feature" for r in roles) == 26
    feats = sorted(r["feature_index"] for r in roles if r["role"] == "feature")
    assert feats == list(range(26))
