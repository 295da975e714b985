"""Range-wise running totals agree with one window per group, whatever the range count."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlytics.operators import evaluate as ev
from learnlytics.operators import prefix
from learnlytics.operators.quantiles import exact_quantiles
from learnlytics.operators.split import split_sizes, stratified_split


@pytest.fixture
def small_ranges(spark):
    """Keep small partitions apart, so that groups span several ranges."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_values_sharing_a_beginning_and_a_count_spread_over_ranges(spark, small_ranges):
    names = [f"Student_{i:05d}" for i in range(5000)]
    df = spark.createDataFrame([("id", 1, n) for n in names], "column string, count long, value string")
    got = prefix.running_totals(df, ["column"], ["count", "value"], ["count"], n_ranges=8)
    assert [r["value"] for r in got.orderBy("cum_count").collect()] == names
    ranged = prefix.in_ranges(df, ["column"], prefix._order_cols(["count", "value"], False), 8)
    sizes = [r["count"] for r in ranged.groupBy("_pfx_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500


def _frame(spark, n=900, groups=3, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(int(i % groups), float(v), int(c)) for i, (v, c) in enumerate(zip(rng.normal(size=n), rng.integers(1, 5, n)))]
    return spark.createDataFrame(rows, "g int, x double, c long")


@pytest.mark.parametrize("descending,inclusive", [(False, True), (True, False), (True, True)])
def test_running_totals_match_window(spark, descending, inclusive):
    df = _frame(spark)
    order = F.col("x").desc() if descending else F.col("x").asc()
    end = 0 if inclusive else -1
    w = Window.partitionBy("g").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    want = {(r["g"], r["x"]): r["s"] for r in df.select("g", "x", F.coalesce(F.sum("c").over(w), F.lit(0)).alias("s")).collect()}
    for n_ranges in [1, 8, 64]:
        got = prefix.running_totals(df, ["g"], ["x"], ["c"], descending, inclusive, n_ranges=n_ranges)
        assert {(r["g"], r["x"]): r["cum_c"] for r in got.collect()} == want


def test_next_values_match_lead(spark):
    df = _frame(spark, seed=1)
    w = Window.partitionBy("g").orderBy(F.col("x").desc())
    want = {(r["g"], r["x"]): r["n"] for r in df.select("g", "x", F.lead("c").over(w).alias("n")).collect()}
    for n_ranges in [1, 16]:
        got = prefix.next_values(df, ["g"], ["x"], ["c"], descending=True, n_ranges=n_ranges)
        assert {(r["g"], r["x"]): r["next_c"] for r in got.collect()} == want


def test_many_range_paths_end_to_end(spark, small_ranges):
    rng = np.random.default_rng(11)
    labels = [int(x) for x in rng.integers(0, 2, 500)]
    scores = [float(x) for x in np.round(rng.random(500), 2)]
    df = spark.createDataFrame([(1, i, y, p) for i, (y, p) in enumerate(zip(labels, scores))], "run_id long, k long, label int, probability double")
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert math.isclose(ev.roc_auc(df, ["run_id"]).first()["auc_roc"], want)
    points = ev.roc_curve(df, ["run_id"]).collect()
    assert sorted(r["point"] for r in points) == list(range(len(points)))
    q = exact_quantiles(df, ["run_id"], "probability", [0.25, 0.5, 0.75]).collect()
    for r in q:
        assert math.isclose(r["value"], float(np.percentile(scores, r["q"] * 100)))
    split = stratified_split(df.select(F.col("k").cast("string").alias("key"), "label"), "key", "label")
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["validation"], sizes["test"]) == split_sizes(500)
