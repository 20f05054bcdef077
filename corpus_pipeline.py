"""A training corpus from the ``documents`` table, in five stages.

``run`` applies the stages in order; each result is written to shared storage and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, language, mixing, sharding, simhash
from marketlake.llm.scratch import saved
from marketlake.sources.tables import read_table

N_SHARDS = 8


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters. A mixture of languages stays, however small each one's share."""
    profiles = language.fit_profiles(docs, F.col("text"), F.col("lang"))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    found = language.identify(rows, profiles)
    return found.where(F.col("language.lang") != language.UNKNOWN).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source so that its words meet its target."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), max_repeats=3)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document one of eight shards of nearly equal bytes."""
    return sharding.sharded_documents(docs, N_SHARDS)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
