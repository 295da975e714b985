"""Approximate nearest neighbours with a forest of hash-prefix trees.

Each tree gives every vector a long hash string, one bit per random direction,
and keeps the strings in a sorted array: the vectors that share a prefix lie
next to each other. A query finds its longest matching prefix in every tree by
binary search, then shortens the prefix by one bit in all trees at once until
enough vectors have been met. Those are ranked by their exact distance.

The index is cut into blocks of rows, each with a forest of its own, and the
queries meet every block in bounded groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import written
from learnlytics.llm.vectors import matrix, usable_vectors

HASH_BITS = 32


class PrefixForest:
    """Sorted hash strings of some vectors, per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.directions = self._directions(vectors.shape[1], trees, seed)
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    @staticmethod
    def _directions(size: int, trees: int, seed: int) -> np.ndarray:
        """Random directions, at right angles to each other as far as the dimension allows."""
        rng, needed, parts = np.random.default_rng(seed), trees * HASH_BITS, []
        while needed > 0:
            parts.append(np.linalg.qr(rng.standard_normal((size, size)))[0][:, :needed])
            needed -= size
        return np.concatenate(parts, axis=1).astype(np.float32)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        trees = self.directions.shape[1] // HASH_BITS
        bits = (vectors.astype(np.float32) @ self.directions > 0).reshape(len(vectors), trees, HASH_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].T.astype(np.int64)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, a mask of the vectors met when at least ``wanted`` were (all of the last level)."""
        size = self.codes.shape[1]
        shifts = np.arange(HASH_BITS + 1)
        for code in self._codes(queries).T:
            low = (code[:, None] >> shifts) << shifts
            high = low + (1 << shifts)
            starts = np.stack([np.searchsorted(c, v) for c, v in zip(self.codes, low)])
            ends = np.stack([np.searchsorted(c, v) for c, v in zip(self.codes, high)])
            met = np.zeros(size, dtype=bool)
            # No level whose ranges hold too few vectors in all trees together can be the last.
            first = int(np.argmax((ends - starts).sum(axis=0) >= min(wanted, size)))
            for level in range(first, HASH_BITS + 1):
                for order, start, end in zip(self.order, starts[:, level], ends[:, level]):
                    met[order[start:end]] = True
                if np.count_nonzero(met) >= wanted:
                    break
            yield met


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    trees: int = 64,
    share: float = 0.5,
    least: int = 1000,
    block_rows: int = 8192,
    query_rows: int = 8192,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance, nearest first.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    distance in double precision; ties go to the smaller id. A query never
    finds its own id. ``share`` is the part of each block that a query meets
    at least before it stops climbing, and never under ``least`` vectors: more
    finds more of the true neighbours and costs more. Vectors that are null, zero or not finite take no part,
    and a query only meets vectors of its own length. Of equal vectors, the
    k + 1 with the smallest ids are indexed, since no more can be answers.
    """
    same = Window.partitionBy("vector").orderBy("id")
    rows = usable_vectors(vectors, id_col, vector_col)
    rows = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).drop("nth")
    rows, asked = written(rows, "indexed-vectors"), usable_vectors(queries, id_col, vector_col)
    blocks, groups = max(1, -(-rows.count() // block_rows)), max(1, -(-asked.count() // query_rows))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def one(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    length = F.size("vector").alias("length")
    index = rows.select("id", "vector", length, one(blocks).alias("block"), every(groups).alias("asked"))
    asked = asked.select("id", "vector", length, every(blocks).alias("block"), one(groups).alias("asked"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(wanted):
            ids, points = found["id"].to_numpy(), matrix(found["vector"])
            query_ids, centres = wanted["id"].to_numpy(), matrix(wanted["vector"])
            met = PrefixForest(points, trees, seed).candidates(centres, max(least, int(np.ceil(share * len(points)))) + k + 1)
            for query_id, centre, mask in zip(query_ids, centres, met):
                at = np.flatnonzero(mask & (ids != query_id))
                distance = np.sqrt(((points[at] - centre) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], distance))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["length", "block", "asked"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys))
    found = found.applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
