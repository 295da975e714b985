"""Evaluation of scored tables: regression errors, classification counts and curves.

Every metric is an aggregate keyed by the caller's group columns (a run, a
model, a target), so many runs are evaluated in one pass and partial
aggregation keeps shuffles small. Exact AUC and the ROC curve need running
counts over scores; those come from range-wise running totals over the
distinct scores of each group, never from a one-task window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from learnlytics.functions.missing import is_non_finite
from learnlytics.operators.joins import join_small
from learnlytics.operators.prefix import RANGE, in_ranges, join_ranges, running_totals
from learnlytics.session import materialize

# Regression --------------------------------------------------------------


def regression_pairs(
    df: DataFrame, targets: Sequence[str], keep: Sequence[str] = (), pred_suffix: str = "_pred"
) -> DataFrame:
    """Long table ``keep..., target, actual, predicted, residual`` of finite, non-null pairs."""
    cells = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.col(t).cast("double").alias("actual"),
                F.col(t + pred_suffix).cast("double").alias("predicted"),
            )
            for t in targets
        ]
    )
    long = df.select(*keep, F.inline(cells))
    ok = (
        F.col("actual").isNotNull()
        & F.col("predicted").isNotNull()
        & ~is_non_finite("actual")
        & ~is_non_finite("predicted")
    )
    return long.where(ok).withColumn("residual", F.col("actual") - F.col("predicted"))


def regression_metrics(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``n, mse, rmse, mae, r2`` per group; r2 is 1 - SSres/SStot (1 or 0 when SStot is 0)."""
    agg = pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("residual") * F.col("residual")).alias("mse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sum(F.col("residual") * F.col("residual")).alias("ss_res"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("ss_tot"),
    )
    r2 = (
        F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot"))
        .when(F.col("ss_res") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        r2.alias("r2"),
    )


def macro_average(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Plain means of r2, mae and rmse over each group's target rows."""
    return metrics.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_targets"),
        F.avg("r2").alias("mean_r2"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
    )


def residual_range(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
    )


# Classification ----------------------------------------------------------


def threshold(score: str | Column, t: float = 0.5) -> Column:
    """1 when the score is strictly above ``t``, else 0; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull(), (s > F.lit(t)).cast("int"))


def argmax(values: str | Column) -> Column:
    """0-based position of the largest value, the first on ties; null if the array is or holds null."""
    a = F.col(values) if isinstance(values, str) else values
    has_null = F.exists(a, lambda x: x.isNull())
    return F.when(a.isNotNull() & ~has_null & (F.size(a) > 0), (F.array_position(a, F.array_max(a)) - 1).cast("int"))


def confusion_counts(rows: DataFrame, group_cols: Sequence[str], label: str = "label", pred: str = "predicted") -> DataFrame:
    """``tn, fp, fn, tp`` per group in one aggregate."""
    y, p = F.col(label), F.col(pred)
    return rows.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Four rows per group (actual x predicted), empty cells as zero."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).cast("bigint").alias("count"))
            for a, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(*group_cols, F.inline(cells))


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def _prf(tp: Column, fp: Column, fn: Column):
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = _div(2 * precision * recall, precision + recall)
    return precision, recall, f1


def binary_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; zero denominators give 0."""
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    precision, recall, f1 = _prf(tp, fp, fn)
    return counts.select(
        *group_cols,
        _div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1_score"),
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per class '0' and '1', then 'accuracy', 'macro avg' and 'weighted avg' rows."""
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    acc = _div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("bigint").alias("support"),
        )

    w0, w1 = _div(s0, n), _div(s1, n)
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
    )
    return counts.select(*group_cols, F.inline(rows))


def score_counts(rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """``group..., score, pos, neg``: labels counted per distinct score."""
    return rows.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered correctly, ties counting half.

    Null when a group lacks either class. Positives above each distinct
    score come from range-wise running totals in descending score order.
    """
    counts = materialize(score_counts(rows, group_cols, label, score))
    return auc_from_counts(counts, group_cols)


def approx_roc_auc(
    rows: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    score: str = "probability",
    bins: int = 100_000,
    tolerance: float = 0.005,
) -> DataFrame:
    """AUC over scores rounded into ``bins`` equal bins of [0, 1], a bin counting as a tie.

    Each group shrinks to at most ``bins + 1`` counted bins in one partial
    aggregate. Treating a bin as a tie moves the AUC by at most half the
    share of (positive, negative) pairs that share a bin; groups where that
    bound exceeds ``tolerance`` are recounted exactly, so every result is
    within ``tolerance``.
    """
    group_cols = list(group_cols)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins)).cast("double") / bins
    binned = materialize(score_counts(rows.withColumn("_bin_score", b), group_cols, label, "_bin_score"))
    bound = binned.groupBy(*group_cols).agg(
        F.try_divide(F.sum(F.col("pos").cast("double") * F.col("neg")), 2.0 * F.sum("pos") * F.sum("neg")).alias("_bound")
    )
    approx = auc_from_counts(binned, group_cols)
    loose = bound.where(F.col("_bound") > tolerance).select(*group_cols)
    if loose.limit(1).count() == 0:
        return approx
    loose = materialize(loose)
    exact = roc_auc(join_small(rows, loose, group_cols, "left_semi"), group_cols, label, score)
    kept = join_small(approx, loose, group_cols, "left_anti")
    return kept.unionByName(exact)


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact AUC from ``group..., score, pos, neg`` counts (ties count half)."""
    above = running_totals(counts, group_cols, ["score"], ["pos"], descending=True, inclusive=False, prefix="above_", written=True)
    agg = above.groupBy(*group_cols).agg(
        F.sum(F.col("neg") * (F.col("above_pos") + F.col("pos") / 2.0)).alias("good"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("good") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*group_cols, auc.alias("auc_roc"))


def roc_curve(rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """ROC points per group, from (inf, 0, 0), dropping points collinear with both neighbours.

    Point i (1 <= i < last) of the curve with the prepended origin has zero
    second differences exactly when the next distinct score has the same
    (negatives, positives) counts as its own, so keeping a point needs only
    the following score's counts.
    """
    counts = materialize(score_counts(rows, group_cols, label, score))
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    ranged = in_ranges(counts, group_cols, [F.col("score").desc()])
    ranges, inside = ([*group_cols, RANGE], Window.partitionBy(*group_cols, RANGE).orderBy(F.desc("score")))
    earlier = Window.partitionBy(*group_cols).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    own = F.struct("pos", "neg")
    # What a range needs of the others: the sums before it and the counts that follow it.
    edges = ranged.groupBy(*ranges).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.max_by(own, "score").alias("first"))
    edges = edges.select(
        *ranges,
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("p", "n")),
        F.lead("first").over(Window.partitionBy(*group_cols).orderBy(RANGE)).alias("next_first"),
    )
    points = join_ranges(ranged, edges, group_cols).select(
        *ranges,
        "score",
        (F.col("p_before") + F.sum("pos").over(inside)).alias("above_pos"),
        (F.col("n_before") + F.sum("neg").over(inside)).alias("above_neg"),
        own.alias("own"),
        F.coalesce(F.lead(own).over(inside), "next_first").alias("next"),
    )
    points = points.where(~F.col("own").eqNullSafe(F.col("next")))
    sizes = points.groupBy(*ranges).agg(F.count("*").alias("points"))
    sizes = sizes.select(*ranges, F.coalesce(F.sum("points").over(earlier), F.lit(0)).alias("points_before"))
    numbered = join_ranges(points, sizes, group_cols).select(
        *group_cols, (F.col("points_before") + F.row_number().over(inside)).cast("int").alias("point"), "score", "above_pos", "above_neg"
    )
    points = join_small(numbered, totals.where((F.col("P") > 0) & (F.col("N") > 0)), list(group_cols)).select(
        *group_cols,
        "point",
        F.col("score").alias("threshold"),
        (F.col("above_neg") / F.col("N")).alias("fpr"),
        (F.col("above_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *group_cols,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def binned_thresholds(n: int = 200, eps: float = 1e-7) -> list[float]:
    """The training-time AUC thresholds: -eps, k/(n-1) for k = 1..n-2, then 1 + eps."""
    return [-eps] + [k / (n - 1) for k in range(1, n - 1)] + [1.0 + eps]


def binned_auc(rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "probability", n: int = 200) -> DataFrame:
    """Trapezoid AUC over ``n`` fixed thresholds, rates counting scores strictly above each.

    Each row falls into the slot ``b`` = number of thresholds below its
    score; counts per slot (at most n + 1 per group) make the rates.
    """
    th = binned_thresholds(n)
    m = 1 << math.ceil(math.log2(n + 1))
    padded = th + [float("inf")] * (m - 1 - n)
    from learnlytics.operators.prefix import count_below

    with_slot = rows.withColumn("_th", F.array(*[F.lit(t) for t in padded])).withColumn(
        "_slot", count_below("_th", F.col(score).cast("double"), m)
    )
    slots = with_slot.groupBy(*group_cols, "_slot").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    grid = slots.select(*group_cols).distinct().select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_slot"))
    full = grid.join(slots, [*group_cols, "_slot"], "left").fillna(0, ["pos", "neg"])
    # Rows with slot > k score strictly above threshold k.
    w_above = Window.partitionBy(*group_cols).orderBy(F.col("_slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    rates = full.select(
        *group_cols,
        "_slot",
        F.coalesce(F.sum("pos").over(w_above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("neg").over(w_above), F.lit(0)).alias("neg_above"),
        F.sum("pos").over(w_all).alias("P"),
        F.sum("neg").over(w_all).alias("N"),
    ).where(F.col("_slot") < n)
    rates = rates.select(
        *group_cols,
        "_slot",
        F.try_divide(F.col("pos_above").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("neg_above").cast("double"), F.col("N")).alias("fpr"),
        "P",
        "N",
    )
    w_next = Window.partitionBy(*group_cols).orderBy("_slot")
    trap = rates.select(
        *group_cols,
        "P",
        "N",
        ((F.col("fpr") - F.lead("fpr").over(w_next)) * (F.col("tpr") + F.lead("tpr").over(w_next)) / 2).alias("area"),
    )
    out = trap.groupBy(*group_cols).agg(F.sum("area").alias("binned_auc"), F.first("P").alias("P"), F.first("N").alias("N"))
    return out.where((F.col("P") > 0) & (F.col("N") > 0)).select(*group_cols, "binned_auc")


def cross_entropy(score: str, label: str, eps: float = 1e-7) -> Column:
    """Binary cross-entropy of a probability, clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    return F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))


def log_loss(rows: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "probability", eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    loss = cross_entropy(score, label, eps)
    return rows.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(loss).alias("log_loss"))


def logits_loss(logits: str | Column, label: str | Column) -> Column:
    """Cross-entropy of a class index under two logits, by the max-shifted log-sum-exp."""
    a = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    l0, l1 = F.try_element_at(a, F.lit(1)), F.try_element_at(a, F.lit(2))
    m = F.greatest(l0, l1)
    lse = m + F.log(F.exp(l0 - m) + F.exp(l1 - m))
    return lse - F.when(y == 1, l1).otherwise(l0)


def log_loss_from_logits(rows: DataFrame, group_cols: Sequence[str], label: str = "label", logits: str = "logits") -> DataFrame:
    a = F.col(logits)
    ok = (
        a.isNotNull()
        & (F.size(a) == 2)
        & F.try_element_at(a, F.lit(1)).isNotNull()
        & F.try_element_at(a, F.lit(2)).isNotNull()
    )
    ok = ok & F.col(label).isin(0, 1)
    return (
        rows.where(ok)
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(logits_loss(logits, label)).alias("log_loss"))
    )


def _with_group_totals(counts: DataFrame, group_cols: Sequence[str], count: str) -> DataFrame:
    """Attach each group's total and number of rows through a size-checked join, not a window."""
    keys = list(group_cols) or ["_all"]
    if not group_cols:
        counts = counts.withColumn("_all", F.lit(0))
    totals = counts.groupBy(*keys).agg(F.sum(count).alias("_total"), F.count(F.lit(1)).alias("_k"))
    return join_small(counts, totals, keys)


def class_distribution(rows: DataFrame, group_cols: Sequence[str], label: str = "label") -> DataFrame:
    counts = rows.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("count"))
    out = _with_group_totals(counts, group_cols, "count")
    return out.select(*group_cols, label, F.col("count").cast("bigint"), (100.0 * F.col("count") / F.col("_total")).alias("pct"))


def class_weights(rows: DataFrame, group_cols: Sequence[str], label: str = "label") -> DataFrame:
    """Balanced weights ``n / (k * n_c)``; a group with one class gets weight 1."""
    counts = rows.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("n_c"))
    out = _with_group_totals(counts, group_cols, "n_c")
    return out.select(*group_cols, label, (F.col("_total") / (F.col("_k") * F.col("n_c"))).alias("weight"))


def share_by(rows: DataFrame, group_cols: Sequence[str], by: str, count_name: str = "rows") -> DataFrame:
    counts = rows.groupBy(*group_cols, by).agg(F.count(F.lit(1)).alias(count_name))
    out = _with_group_totals(counts, group_cols, count_name)
    return out.select(
        *group_cols, by, F.col(count_name).cast("bigint"), (100.0 * F.col(count_name) / F.col("_total")).alias("pct")
    )


# Residual distributions --------------------------------------------------


def residual_histogram(pairs: DataFrame, group_cols: Sequence[str], value: str = "residual") -> DataFrame:
    """Equal-width histogram per group with numpy's automatic bin width.

    width = min(Sturges, max(Freedman-Diaconis, sqrt rule / 2)); edges are
    ``lo + k * ((hi - lo) / bins)`` with the last edge exactly ``hi``; a bin
    holds [edge k, edge k+1) and the last bin also holds ``hi``. The pairs are
    scanned once, for the number of each value; all else comes from these.
    """
    from learnlytics.operators.quantiles import exact_quantiles, value_counts

    pairs = value_counts(pairs, group_cols, value)
    q = exact_quantiles(pairs, group_cols, value, [0.25, 0.75], counted=True)
    iqr = q.groupBy(*group_cols).agg(
        (F.max(F.when(F.col("q") == 0.75, F.col("value"))) - F.max(F.when(F.col("q") == 0.25, F.col("value")))).alias("iqr")
    )
    stats = pairs.groupBy(*group_cols).agg(F.sum("_n").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    stats = stats.join(iqr, list(group_cols))
    span = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    sturges = span / (F.log2(n) + 1)
    fd = 2 * F.col("iqr") / F.pow(n, 1 / 3)
    sqrt_rule = span / F.sqrt(n)
    width = F.least(sturges, F.greatest(fd, sqrt_rule / 2))
    bins = F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("int")
    stats = stats.select(
        *group_cols,
        "n",
        F.when(span == 0, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("first"),
        F.when(span == 0, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("last"),
        bins.alias("bins"),
    ).withColumn("step", (F.col("last") - F.col("first")) / F.col("bins"))

    def edge(k: Column) -> Column:
        return F.when(k >= F.col("bins"), F.col("last")).otherwise(k * F.col("step") + F.col("first"))

    x = F.col(value)
    k0 = F.least(F.greatest(F.floor((x - F.col("first")) / F.col("step")), F.lit(0)), F.col("bins") - 1).cast("int")
    binned = join_small(pairs, stats, list(group_cols)).withColumn("_k", k0)
    binned = binned.withColumn("_k", F.when(x < edge(F.col("_k")), F.col("_k") - 1).otherwise(F.col("_k")))
    binned = binned.withColumn(
        "_k",
        F.when((x >= edge(F.col("_k") + 1)) & (F.col("_k") != F.col("bins") - 1), F.col("_k") + 1).otherwise(F.col("_k")),
    )
    counts = binned.groupBy(*group_cols, "_k").agg(F.sum("_n").alias("count"))
    grid = stats.select(*group_cols, "first", "last", "bins", "step", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("_k"))
    out = grid.join(counts, [*group_cols, "_k"], "left")
    return out.select(
        *group_cols,
        F.col("_k").cast("int").alias("bin"),
        edge(F.col("_k")).alias("lower"),
        edge(F.col("_k") + 1).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kernels_on_grid(x: np.ndarray, grid: np.ndarray, h: float, rows: int = 128) -> np.ndarray:
    """Sum of the values' Gaussian kernels at each grid point, ``rows`` values at a time, which fit the processor's cache."""
    sums = np.zeros(len(grid))
    for start in range(0, len(x), rows):
        kernels = grid - x[start : start + rows, None]
        kernels *= kernels
        kernels /= -2 * h * h
        sums += np.exp(kernels, out=kernels).sum(axis=0)
    return sums


def residual_density(pairs: DataFrame, group_cols: Sequence[str], value: str = "residual", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points per group (Scott-style bandwidth).

    Each Arrow batch adds up its residuals' kernels on the grid with NumPy, so
    only ``points`` sums per group and batch are shuffled.
    """
    stats = pairs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.stddev_samp(value).alias("h"),
    )
    stats = stats.withColumn("h", F.col("h") * F.pow(F.col("n").cast("double"), -0.2)).where("n >= 2 and h > 0")
    stats = materialize(stats)
    joined = join_small(pairs.select(*group_cols, F.col(value).alias("_x")), stats, list(group_cols))
    joined = joined.select(*group_cols, "lo", "hi", "h", "_x")
    steps = np.arange(points)

    def kernel_sums(batches):
        for pdf in batches:
            rows = []
            for key, part in pdf.groupby(list(group_cols), dropna=False, sort=False):
                lo, hi, h = part[["lo", "hi", "h"]].iloc[0]
                grid = lo + steps * (hi - lo) / (points - 1)
                rows.append((*key, kernels_on_grid(part["_x"].to_numpy(), grid, h)))
            yield pd.DataFrame(rows, columns=[*group_cols, "_sums"])

    schema = StructType([*joined.select(*group_cols).schema.fields, StructField("_sums", ArrayType(DoubleType()))])
    partial = joined.mapInPandas(kernel_sums, schema).select(*group_cols, F.posexplode("_sums").alias("point", "_s"))
    sums = partial.groupBy(*group_cols, "point").agg(F.sum("_s").alias("_s"))
    return join_small(sums, stats, list(group_cols)).select(
        *group_cols,
        "point",
        (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"),
        (F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def approx_quantiles(pairs: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Actual values within ``n / accuracy`` ranks of each quantile, from a mergeable sketch."""
    agg = pairs.groupBy(*group_cols).agg(F.percentile_approx(value, list(probs), accuracy).alias("_v"))
    cells = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*group_cols, F.inline(cells))

