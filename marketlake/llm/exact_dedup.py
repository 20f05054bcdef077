"""Exact duplicates of whole texts by most-significant-first radix partitioning."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import saved

FIRST_DIGIT = 64
DIGIT_GROWTH = 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is."""
    one_byte_each = F.octet_length(text) == F.char_length(text)
    return F.when(one_byte_each, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z.

    Every level of the radix tree takes the next bytes of the texts that still
    share a node with others: the first 64 characters, then 16 times as many at
    each level, so a text of any length needs few levels. A node is done when it
    holds one text or its texts have ended; only the others move on. Texts are
    compared byte by byte, never by digest. Nodes are counted with a combinable
    aggregate and joined back, so a node of any size is spread over tasks. The joins
    always shuffle, as nodes carry parts of texts and are too wide to broadcast.

    Returns one row per input row: the id column, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    A null text counts as empty. In a group without any id, ``keep_id`` is null
    and no row is kept; rows that repeat the kept id and text are all kept. Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    active = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.lit(0).cast("long").alias("node"))
    done = []
    start, width = 1, FIRST_DIGIT
    while True:
        digit = lower_ascii(F.substring("text", start, width)).alias("digit")
        ended = (F.char_length("text") < start + width).alias("ended")
        keys = ["node", "digit", "ended"]
        shared = (
            active.select("id", "node", digit, ended)
            .groupBy(*keys)
            .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
            .where("group_size > 1")
            .withColumn("next", F.monotonically_increasing_id())
        )
        shared = saved(shared, f"radix_nodes_{start}")
        digest = F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
        finished = (
            active.select("id", "node", digit, ended, digest)
            .join(shared.hint("merge"), keys, "left")
            .where(F.col("ended") | F.col("next").isNull())
            .select(
                "id",
                F.when(F.col("next").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                "text_sha256",
            )
        )
        done.append(finished)
        open_nodes = shared.where(~F.col("ended")).select("node", "digit", "next")
        if open_nodes.isEmpty():
            break
        active = saved(
            active.where(~ended)
            .select("id", "text", "node", digit)
            .join(open_nodes.hint("merge"), ["node", "digit"])
            .select("id", "text", F.col("next").alias("node")),
            f"radix_texts_{start}",
        )
        start, width = start + width, width * DIGIT_GROWTH
    return reduce(DataFrame.unionByName, done).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )
