"""From raw documents to encoded training text.

Toxic documents go, then lines that many documents share, then near copies.
The sources of what is left are mixed to their weights, and the mix is encoded.
Each stage takes what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.jobs import mixed_sources, piece_digests, toxicity_scores
from learnlytics.llm.line_dedup import drop_shared_lines
from learnlytics.llm.simhash import simhash_groups
from learnlytics.llm.store import written
from learnlytics.sources.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a written key for each row, as ids can be missing or repeated."""
    return written(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't more likely toxic than not."""
    keyed = with_row_key(docs)
    scores = toxicity_scores(keyed, read_table(spark, data_dir, "labels"), "row_key")
    rejected = scores.where("score >= 0.5").select("row_key")
    return keyed.join(rejected, "row_key", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    found = drop_shared_lines(docs)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return found.select(*(changed.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, one with the smallest id, of each group of near copies."""
    keyed = with_row_key(docs)
    groups = simhash_groups(keyed, "row_key").select("row_key", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first)
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixed_sources(docs, read_table(spark, data_dir, "labels"))
    mixed = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.alias("d").join(mixed.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    times = F.explode(F.sequence(F.lit(1), F.col("m.copies").cast("int")))
    return taken.select(F.struct("d.*").alias("doc"), times).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of every document of the mix."""
    return piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
