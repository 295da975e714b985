"""Jobs over the corpus tables of a data folder; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.line_dedup import drop_shared_lines
from learnlytics.llm.mixing import mix_sources
from learnlytics.llm.packing import pack_documents
from learnlytics.llm.pieces import encode_texts
from learnlytics.llm.resampling import resample_to_target
from learnlytics.llm.secret_scan import BASE_RULES, find_secrets
from learnlytics.llm.sharding import assign_shards
from learnlytics.llm.simhash import simhash_groups
from learnlytics.llm.token_counts import count_tokens
from learnlytics.llm.toxicity import fit_examples, score_toxicity
from learnlytics.llm.vector_dedup import near_vectors
from learnlytics.llm.vector_search import nearest
from learnlytics.llm.whitening import whitened_table
from learnlytics.sources.tables import read_table

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
TOKEN_LIMIT = 512
SHARDS = 24


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str) -> Column:
    """One document in five, by the checksum of its id, is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def quality_weights(labels: DataFrame) -> DataFrame:
    """``weight`` of every rated document: good ones count twice as much as unrated ones, poor ones half."""
    rated = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("rating"))
    return rated.select("doc_id", F.when(F.col("rating") > 0, 2.0).otherwise(0.5).alias("weight"))


def mixed_sources(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix of ``docs`` at the corpus's source weights."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, quality=quality_weights(labels))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixed = mixed_sources(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def drop_shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because many documents share them, and a digest of the rest."""
    found = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", _hex_digest(F.col("kept")).alias("kept_sha256"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Toxicity of ``docs``, named by ``key``, by examples among them that aren't held out."""
    return score_toxicity(docs, fit_examples(docs, labels.where(~held_out("doc_id"))), key)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the examples it rests on."""
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", predicted, "evidence")


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, their digest, and where each secret is."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(one, ",")

    def named(kind: str):
        return lambda s: F.when(s["kind"] == kind, 1)

    basic = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.array_compact(F.transform("secrets", named(kind)))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, _hex_digest(listed(basic)).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document among 24 shards, and its shard if there were 25."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    columns = {"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text)}
    placed = assign_shards(read_table(spark, data_dir, "documents"), "doc_id", SHARDS, columns)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def simhash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's pieces, and a digest of the text they decode to."""
    return piece_digests(read_table(spark, data_dir, "documents"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` as counts and digests."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hex_digest(ids).alias("ids_sha256"),
        _hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resample_to_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whiten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its table's 32 largest principal components, each with variance 1."""
    return whitened_table(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
