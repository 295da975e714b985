"""Near-duplicate embeddings by cosine, compared tile by tile.

Vectors are turned so that the directions in which the corpus varies most come
first. A tile adds up products over the leading dimensions; what the remaining
ones can still add is at most the product of the two remaining lengths. Pairs
that can't reach the threshold any more are given up, and only the rest is
compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.components import connected_components
from learnlytics.llm.store import written
from learnlytics.llm.tiles import in_tiles
from learnlytics.llm.vectors import matrix, usable, usable_vectors

SAMPLE_ROWS = 8192
STRIP_ROWS = 1024
SLACK = 1e-4  # single-precision error of the bounds; the final comparison is in double precision


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, by falling share of the vectors' length along them."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def linked(left: np.ndarray, right: np.ndarray, turned: tuple[np.ndarray, np.ndarray], threshold: float):
    """Rows and columns that may hold links, and which of their pairs reach ``threshold``.

    ``left`` and ``right`` are unit vectors; ``turned`` the same along the principal axes.
    """
    rows, columns, size = np.arange(len(left)), np.arange(len(right)), left.shape[1]
    for lead in sorted({-(-size // 4), -(-size // 2), -(-3 * size // 4)}):
        a, b = turned[0][rows], turned[1][columns]
        rest = [np.linalg.norm(x[:, lead:], axis=1) for x in (a, b)]
        open_pairs = a[:, :lead] @ b[:, :lead].T + np.outer(*rest) >= threshold - SLACK
        rows, columns = rows[open_pairs.any(axis=1)], columns[open_pairs.any(axis=0)]
    return rows, columns, left[rows] @ right[columns].T >= threshold


def roots(links: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column reaches over ``links``."""
    none = np.iinfo(np.int64).max
    rows = row_ids
    while True:
        columns = np.minimum(column_ids, np.where(links, rows[:, None], none).min(axis=0, initial=none))
        new = np.minimum(rows, np.where(links, columns, none).min(axis=1, initial=none))
        if np.array_equal(new, rows):
            return rows, columns
        rows = new


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    block_rows: int = 8192,
) -> DataFrame:
    """Links and group of every vector, where two vectors link at a cosine of ``threshold`` or more.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, its own included) and ``kept``
    (true for that smallest id). Vectors that are null, zero or not finite
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once for all. Every pair is compared, so the work grows with the
    square of the number of different vectors. Rows repeating an id count as
    vectors of their own in ``n_links``.
    """
    rows = written(usable_vectors(vectors, id_col, vector_col), "vectors")
    distinct = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    axes = {}
    for size in sample.map(len).unique():
        points = matrix(sample[sample.map(len) == size])
        axes[size] = principal_axes(points / np.linalg.norm(points, axis=1, keepdims=True))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = (tile[tile["block"] == tile[side].iloc[0]] for side in ("tile_low", "tile_high"))
        if not len(low) or not len(high):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        alone = tile["tile_low"].iloc[0] == tile["tile_high"].iloc[0]
        ids, copies = ([side[c].to_numpy() for side in (low, high)] for c in ("id", "copies"))
        units = [matrix(side["vector"]) for side in (low, high)]
        units = [points / np.linalg.norm(points, axis=1, keepdims=True) for points in units]
        size = units[0].shape[1]
        turned = [(points @ axes.get(size, np.eye(size))).astype(np.float32) for points in units]
        out = []
        for start in range(0, len(low), STRIP_ROWS):
            strip = slice(start, start + STRIP_ROWS)
            rows, columns, links = linked(units[0][strip], units[1], (turned[0][strip], turned[1]), threshold)
            row_ids, column_ids = ids[0][strip][rows], ids[1][columns]
            links &= row_ids[:, None] != column_ids
            row_roots, column_roots = roots(links, row_ids, column_ids)
            counts = links @ copies[1][columns].astype(float)
            out.append(pd.DataFrame({"id": row_ids, "links": counts, "root": row_roots}))
            # A block compared with itself has met each pair from both ends already.
            counts = np.zeros(len(columns)) if alone else copies[0][strip][rows].astype(float) @ links
            out.append(pd.DataFrame({"id": column_ids, "links": counts, "root": column_roots}))
        return pd.concat(out).astype("int64")

    blocks = F.lit(-(-distinct.count() // block_rows) or 1)
    tiles = in_tiles(distinct, "id", blocks).withColumn("length", F.size("vector"))
    found = tiles.groupBy("length", "tile_low", "tile_high").applyInPandas(compare, "id long, links long, root long")
    found = written(found.where("links > 0 or root <> id"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    placed = rows.join(classes, "vector").select("id", "n_links", "component_id")
    rest = vectors.where(~usable(F.col(vector_col), F.col(id_col))).select(F.col(id_col).cast("long").alias("id"))
    every = placed.union(rest.select("id", F.lit(0).cast("long"), "id"))
    return every.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)
