"""The corpus pipeline: from raw documents to shards ready for training.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame. ``run``
writes every stage's result to the shared checkpoint folder and continues from the
written copy, so a lost executor never costs more than the stage at work.
"""

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, language_id, ngram_join, shards, source_mix
from strata.sources.tables import read_table
from strata.sources.workspace import fresh_workspace


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return language_id.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.one_per_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Order documents so that every stretch holds the sources in their target proportions."""
    return source_mix.mix_sources(docs).orderBy("mix_block", "mix_place")


def sharded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal documents to 40 shards of nearly equal size, each in the mixed order."""
    return shards.shard_documents(docs, 40, order=("mix_block", "mix_place")).drop("mix_block", "mix_place")


STAGES = [
    ("known_language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("mixed_sources", mixed_sources),
    ("sharded", sharded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    docs = read_table(spark, base, "documents")
    folder = fresh_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
