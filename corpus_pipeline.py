"""From raw documents to training shards, one stage after the other.

Each stage takes (spark, documents so far, folder of tables). Its result is written as
Parquet and read again for the next one, so a failed stage starts from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_insights.llm import contamination, jobs, mixing, quality, sharding, simhash
from asset_insights.llm.storage import intermediate_tables, remove, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no rule of the latest policy."""
    return quality.accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.one_per_component(docs, shingle_words=4, max_bits=4)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages: contaminated ones go, small hits are cut out."""
    clean = contamination.decontaminated(docs, jobs.table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeated(mixing.mixed(docs, jobs.mix_levels(), list(jobs.MIX_WEIGHTS), seed=jobs.MIX_SEED))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard they belong to."""
    return sharding.sharded(docs, jobs.SHARD_BYTES)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Only the last result stays in the shared folder."""
    docs, held = jobs.table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with intermediate_tables() as made:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        # The stage's own tables and its input have been read for the last time.
        remove(held + made[:-1])
        held = made[-1:]
    return docs
