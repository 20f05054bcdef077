"""The operators applied to the tables of a data folder, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    packing,
    repeated_spans,
    set_similarity,
    sharding,
    simhash,
    token_counts,
    whitening,
    word_runs,
)
from marketlake.sources.tables import read_table

N_SHARDS = 8
TOKEN_LIMIT = 4096
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles of two thirds of the labelled documents.

    The last third, chosen by a checksum of the id, is held out for measuring accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = language.fit_profiles(docs.where(~held_out), F.col("text"), F.col("lang"))
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"),
        F.col("language.languages").alias("languages"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    rows = sharding.shard_rows(read_table(spark, data_dir, "documents"), N_SHARDS)
    return rows.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(docs, F.col("doc_id"), F.col("text"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the packed files."""
    docs = read_table(spark, data_dir, "documents")
    return packing.read_packed(packing.write_packed(docs, tokenizer_path("word_bpe_49k.json"), END_ID))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 35-word sequences that occur more than once."""
    kept = repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the place."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.contaminated(docs, benchmark, decontamination.LEAST_WORDS).drop("key")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, weighted 1, 2, 3 in turn."""
    sized = mixing.mix_sizes(read_table(spark, data_dir, "documents"))
    mixed = mixing.with_copies(sized, mixing.plan_mix(sized), F.col("source"), F.col("rank"))
    return mixed.select(
        "doc_id",
        "size",
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("size") * F.col("mix.copies")).alias("taken"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened principal components of every embedding, in steps of 1/256."""
    rows = whitening.whitened(read_table(spark, data_dir, "embeddings"), components=4, steps=256)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or step by step."""
    groups = set_similarity.similar_groups(read_table(spark, data_dir, "documents"), shingle=4, percent=85)
    return groups.withColumnRenamed("component", "component_id")


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of repeated words in each text, the run with most periods, and digests of all runs and of the text without repeats."""
    found = word_runs.collapse_runs(docs)

    def stronger(best: Column, run: Column) -> Column:
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", F.aggregate("runs", none, stronger))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
