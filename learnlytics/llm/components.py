"""Connected components: in Spark for a whole table of links, in NumPy for the links one task has found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` has two bigint columns, ``a`` and ``b``; order, repeats and
    self-links don't matter. Returns ``id`` and ``component_id``.

    Alternates two star steps until each component is a star around its
    smallest id: first every neighbour above an id moves to that id's smallest
    neighbour, then all smaller neighbours of an id do. Each step is a grouped
    minimum (combined map-side) and a join that adaptive execution can split,
    so an id with very many links never has to fit into one task. The number
    of steps grows with the logarithm of the longest chain.
    """
    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    stars = written(stars.where("high <> low").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
                stars.select("low", "low").distinct()
            )
        before = state
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "least").distinct()
        down = up.groupBy("high").agg(F.min("least").alias("low"))
        moved = up.join(down, "high").where("least <> low").select("least", "low")
        stars = written(moved.union(down).toDF("high", "low").distinct(), "links")


def smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions, the smallest position that links ``a[i]``-``b[i]`` lead to."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label
