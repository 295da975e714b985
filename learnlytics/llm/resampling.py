"""Choice of documents that resemble a target collection.

Words and word runs are hashed into buckets. A bucket's gain says how much
more usual it is in the target texts than in the documents; a document's weight
is the mean gain of its features. Adding random noise of the right form to the
weights and taking the highest sums draws documents by importance, without
replacement.

Features are counted for many texts at once: the texts are joined with a
separator, one search finds all words, and their places tell the text of each.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.llm.store import written

#: Words are stretches of ASCII letters and digits and of all other characters, here as UTF-8 in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BATCH_ROWS = 256
#: Noise and gains are in thousandths of a natural logarithm.
UNIT = 1000


def text_features(texts: list[bytes | None], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and text and bucket of every run of up to ``longest`` words."""
    joined = b"\0".join(t or b"" for t in texts).lower()
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    found = list(WORD.finditer(joined))
    words = [m[0] for m in found]
    text = np.searchsorted(ends, np.fromiter((m.start() for m in found), np.int64, len(found)), side="right")
    places, hashes = [text], [np.fromiter(map(crc32, words), np.int64, len(words))]
    for n in range(2, longest + 1):
        runs = map(b" ".join, zip(*(words[k:] for k in range(n))))
        inside = text[: 1 - n] == text[n - 1 :]
        places.append(text[: 1 - n][inside])
        hashes.append(np.fromiter(map(crc32, runs), np.int64, max(len(words) - n + 1, 0))[inside])
    return np.bincount(text, minlength=len(texts)), np.concatenate(places), np.concatenate(hashes) % buckets


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.column(0).slice(at, BATCH_ROWS).to_pylist()
                total += np.bincount(text_features(part, longest, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "uses"])

    found = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, uses long")
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, uses in found.groupBy("bucket").agg(F.sum("uses")).collect():
        total[bucket] = uses
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target than in the source, in whole units."""
    ours, theirs = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = (((t + 1) * ours) / ((s + 1) * theirs) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(UNIT * math.log(r)) for r in ratios], dtype=np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those like the ``target`` texts.

    Returns a row for each row: ``id_col``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; null if not drawn). Null and empty texts
    have no features, weigh 0 and are never drawn. The noise depends on the
    seed and the id, so a repeated run agrees; rows that repeat an id share
    it, as do rows without one. Ties go to the smaller id, missing ids last.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))

    def weigh(batches):
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                words, text, bucket = text_features(part.column(1).to_pylist(), longest, buckets)
                features = np.bincount(text, minlength=len(part))
                # Whole numbers far below 2**53, so the sums are exact.
                total = np.bincount(text, gains[bucket], minlength=len(part)).astype(np.int64)
                columns = [part.column(0), words, features, total // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays(
                    [columns[0], *map(pa.array, columns[1:])], ["id", "n_words", "n_features", "weight"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-UNIT * F.ln(-F.ln(draw)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    # Scores are whole numbers in a range that gains and noise limit, so this table stays small at any size.
    steps = able.groupBy("score").agg(F.count("*").alias("rows"))
    above = F.sum("rows").over(Window.orderBy(F.desc("score"))) - F.col("rows")
    steps = steps.select("score", above.alias("above")).where(F.col("above") < drawn)
    near = able.join(F.broadcast(steps), "score")
    order = Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last(), "n_features", "weight")
    rank = (F.col("above") + F.row_number().over(order)).cast("long")
    ranked = near.withColumn("rank", F.when(rank <= drawn, rank)).drop("above")
    others = scored.join(F.broadcast(steps.select(F.col("score").alias("high"))), F.col("score") == F.col("high"), "left")
    others = others.where((F.col("n_words") < min_words) | F.col("high").isNull()).withColumn("rank", F.lit(None).cast("long"))
    every = ranked.unionByName(others.drop("high"))
    return every.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
