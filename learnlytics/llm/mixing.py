"""Mixing sources to target weights.

Every document draws an exponential key, divided by its quality weight, so that
good documents tend to come early. A source gives whole epochs of all its
documents first, then a part of one more: its documents in the order of their
keys until the target size is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import written

RANGE_ROWS = 20_000


def word_count(text: str) -> Column:
    """Number of stretches between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources take ``weights`` in turn by name (code points, null last) and
    share ``share`` times the total size. No target exceeds ``most_epochs``
    times its source's size; what is over goes to the others by weight. A
    source is full if its limit per weight is below the common level. Taking
    sources as full in the order of that ratio raises the level for the rest
    as long as it is right to do so, so the highest level is the true one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sizes = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    sizes = sizes.withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sizes = sizes.withColumn("level", level)
    highest = F.max("level").over(Window.partitionBy())
    return sizes.withColumn("target", F.least("limit", highest * F.col("weight"))).drop("limit", "weight", "level")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float,
    quality: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes every document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (both of
    the document's source), ``copies`` and ``taken`` (words taken, repeats
    counted). ``quality`` has a positive ``weight`` for ids in ``id_col``, each
    id once; documents without one weigh 1.
    The document at which a source reaches its target is taken if that brings
    the source nearer to it. Null sources form a source, null texts have no
    words, and wordless documents are taken with their source's whole epochs
    and never beyond. The draw depends on id, text and seed only, so a repeated
    run agrees; identical rows draw the same key and are taken in any order.

    A source is never sorted as a whole: its keys are cut into small ranges,
    sizes are summed per range, and only the range in which the target falls
    is put in order.
    """
    size = word_count(text_col)
    name, text = F.col(id_col), F.col(text_col)
    draw = F.pmod(F.xxhash64(name, F.length(text), F.crc32(text.cast("binary")), F.lit(seed)), F.lit(1 << 52))
    key = -F.ln((draw + F.lit(0.5)) / F.lit(float(1 << 52)))
    rows = docs.select(name.alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), key.alias("key"))
    if quality is not None:
        rated = quality.select(F.col(id_col).alias("id"), "weight")
        rows = rows.join(rated, "id", "left").withColumn("key", F.col("key") / F.coalesce("weight", F.lit(1.0))).drop("weight")
    rows = written(rows, "mix-keys")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources, weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    sources = sources.withColumn("epochs", epochs.cast("long"))
    sources = sources.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    # 1 - exp(-key) spreads the keys of weight 1 evenly over the ranges.
    ranges = rows.count() // RANGE_ROWS * 4 + 16
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))
    same = [F.col("a.source").eqNullSafe(F.col("b.source"))]
    starts = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    upto = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    starts = starts.withColumn("start", upto - F.col("range_size"))
    starts = starts.alias("a").join(sources.alias("b"), same).select(
        "a.source", "range", "start", "range_size", "source_size", "target", "epochs", "rest"
    )
    starts = written(starts, "mix-ranges")
    placed = rows.alias("a").join(starts.alias("b"), [*same, F.col("a.range") == F.col("b.range")]).select(
        "id", "a.source", "size", "key", "a.range", "start", "range_size", "source_size", "target", "epochs", "rest"
    )
    cut = (F.col("start") < F.col("rest")) & (F.col("start") + F.col("range_size") >= F.col("rest"))
    order = Window.partitionBy("source", "range").orderBy("key", "id")
    middle = F.col("start") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    more = (F.col("size") > 0) & (F.col("middle") < F.col("rest"))
    inside = placed.where(cut).withColumn("middle", middle).withColumn("more", more.cast("long")).drop("middle")
    outside = placed.where(~cut).withColumn("more", ((F.col("start") < F.col("rest")) & (F.col("size") > 0)).cast("long"))
    copies = F.col("epochs") + F.col("more")
    mixed = inside.unionByName(outside).withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", "taken")
