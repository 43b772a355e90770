"""Corpus jobs: each applies one operator to whole tables.

``tables`` is the folder with ``documents.parquet`` and ``benchmark.parquet``. All columns of
a document but those named are left aside; null texts count as empty.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights.llm import (contamination, interpolation, licenses, mixing, quality, resampling, sharding, simhash, substrings,
                                token_records, vector_codes)
from asset_insights.llm.storage import stored
from asset_insights.session import run_folder

#: Sources crawled from the open web; all others are curated collections.
CRAWLED = ("src0",)
#: Weights by domain, then language; sources within a language share evenly.
MIX_WEIGHTS = ({"web": 0.4, "curated": 0.6}, {"en": 0.7, "de": 0.1, "fr": 0.1, "es": 0.1}, {})
MIX_SEED = 17
SHARD_BYTES = 16 << 20
#: One document in so many is left out of a language model's training.
FOLDS, HELD_OUT_FOLD = 7, 2


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def mix_levels() -> dict[str, Column]:
    """The tree of sources: domain, language, source."""
    return {
        "domain": F.when(F.col("source").isin(*CRAWLED), "web").otherwise("curated"),
        "language": F.col("lang"),
        "origin": F.col("source"),
    }


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=4, max_bits=4)


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of the items' IDs."""
    found = contamination.report(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the latest policy."""
    rows = quality.ledger(table(spark, tables, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures",
        (~quality.passes(policy=1)).alias("base_failed"), quality.passes().alias("kept"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return licenses.scan(table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, none over the byte limit unless one document is."""
    return sharding.sharded(table(spark, tables, "documents"), SHARD_BYTES).select(
        "doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_bytes")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model that has not seen one fold of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS
    scored = interpolation.scores(table(spark, tables, "documents"), training=fold != HELD_OUT_FOLD)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents the mix of sources reads, and how often."""
    mix = mixing.mixed(table(spark, tables, "documents"), mix_levels(), list(MIX_WEIGHTS), seed=MIX_SEED)
    return mix.select("doc_id", "lang", "source", "copies")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    cut = substrings.without_repeats(table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in token records that are written and read back.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    folder = run_folder(spark, "token_records")
    token_records.write_records(table(spark, tables, "documents"), folder,
                                tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = token_records.read_records(token_records.read_index(spark, folder), folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every usable embedding, its error and that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compressed(table(spark, tables, "embeddings"))
    codes = stored(codes, "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def target_draw(spark: SparkSession, tables: str) -> DataFrame:
    """The tenth of all documents that a draw by likeness to the benchmark picks, with every document's score."""
    scores = resampling.scored(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return resampling.ranked(scores).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
