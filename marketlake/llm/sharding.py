"""Shards of equal size from a k-d tree over document metadata."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.budgets import RANK_BITS, STEP_BITS, budget_thresholds
from marketlake.llm.scratch import saved

HASH_BITS = (RANK_BITS - STEP_BITS) // 2
SLOT_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class Split:
    """An inner node: rows whose rank along dimension ``dim`` is below ``threshold`` go to the left half."""

    node: int
    dim: int
    low: float
    high: float
    threshold: int


@dataclass(frozen=True)
class Tree:
    levels: list[list[Split]]
    leaves: dict[int, int]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, as a line of it takes; null counts as no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def features(text: Column, lang: Column) -> Column:
    """Metadata dimensions of a document: size, share of bytes beyond ASCII, and language.

    All depend on the document's content, so copies of a text lie at one point and
    are only parted where a cut has to go through them.
    """
    size = text_size(text)
    beyond = (size - 1 - F.coalesce(F.char_length(text), F.lit(0))) / size
    return F.array(F.log2(size.cast("double")), beyond, F.pmod(F.xxhash64(lang), F.lit(1024)).cast("double"))


def _rank(dim: Column, low: Column, high: Column) -> Column:
    """Order along one dimension in 4,096 steps, then by text and last by document."""
    last = (1 << STEP_BITS) - 1
    span = F.when(high > low, high - low).otherwise(F.lit(1.0))
    step = F.greatest(F.lit(0), F.least(F.lit(last), F.floor((dim - low) / span * last))).cast("long")
    return F.shiftleft(step, 2 * HASH_BITS) + F.shiftleft(F.col("text_rank"), HASH_BITS) + F.col("id_rank")


def points(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with what the tree needs to place a row: ``size``, ``dims``, ``text_rank`` and ``id_rank``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        "*",
        text_size(F.col(text_col)).alias("size"),
        features(text, F.col(lang_col)).alias("dims"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - HASH_BITS).alias("text_rank"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(1)), 64 - HASH_BITS).alias("id_rank"),
    )


def _descend(rows: DataFrame, splits: list[Split]) -> DataFrame:
    """Move the rows of ``splits``' nodes to a child: node n has the children 2n and 2n + 1."""
    table = rows.sparkSession.createDataFrame(
        [(s.node, s.dim, s.low, s.high, s.threshold) for s in splits],
        "at long, dim int, low double, high double, threshold long",
    )
    right = _rank(F.element_at("dims", F.col("dim") + 1), F.col("low"), F.col("high")) >= F.col("threshold")
    child = F.when(F.col("at").isNull(), F.col("node")).otherwise(2 * F.col("node") + right.cast("long"))
    return rows.join(F.broadcast(table), F.col("node") == F.col("at"), "left").select(
        *[rows[c] for c in rows.columns if c != "node"], child.alias("node")
    )


def fit_tree(rows: DataFrame, target_bytes: float) -> Tree:
    """Split ``rows`` (from ``points``) at weighted medians until every leaf holds about ``target_bytes``.

    All nodes of a level are split together. A node is cut along the dimension in
    which it is widest, measured against the whole table's width, at the point
    that halves its bytes (or parts them as its leaves need, if their number is
    odd). The tree has one entry per shard and no more.
    """
    n_dims = 3
    stats = [F.sum("size").alias("size")]
    stats += [f(F.element_at("dims", i + 1)).alias(f"{n}{i}") for i in range(n_dims) for n, f in (("lo", F.min), ("hi", F.max))]
    total = rows.agg(*stats).first()
    if total.size is None:
        return Tree([], {1: 0})
    wide = [max(total[f"hi{i}"] - total[f"lo{i}"], 1e-9) for i in range(n_dims)]
    parts = {1: max(1, round(total.size / target_bytes))}
    at = rows.select(F.lit(1).cast("long").alias("node"), *rows.columns)
    levels: list[list[Split]] = []
    while any(n > 1 for n in parts.values()):
        chosen, needs = {}, {}
        for r in at.where(F.col("node").isin([k for k, n in parts.items() if n > 1])).groupBy("node").agg(*stats).collect():
            dim = max(range(n_dims), key=lambda i: (r[f"hi{i}"] - r[f"lo{i}"]) / wide[i])
            chosen[r.node] = (dim, r[f"lo{dim}"], r[f"hi{dim}"])
            needs[str(r.node)] = r.size * (parts[r.node] // 2) / parts[r.node]
        picked = rows.sparkSession.createDataFrame([(k, *v) for k, v in chosen.items()], "at long, dim int, low double, high double")
        ranked = at.join(F.broadcast(picked), F.col("node") == F.col("at")).select(
            F.col("node").cast("string").alias("grp"),
            _rank(F.element_at("dims", F.col("dim") + 1), F.col("low"), F.col("high")).alias("rank"),
            F.col("size").alias("weight"),
        )
        cuts = budget_thresholds(ranked, needs)
        level = [Split(k, *v, cuts[str(k)]) for k, v in chosen.items()]
        levels.append(level)
        at = _descend(at, level)
        grown = {}
        for node, n in parts.items():
            if node in chosen:
                grown |= {2 * node: n // 2, 2 * node + 1: n - n // 2}
            elif n == 1:
                grown[node] = 1
        parts = grown
    return Tree(levels, {node: i for i, node in enumerate(sorted(parts))})


def place(rows: DataFrame, tree: Tree) -> DataFrame:
    """Add to each row of ``points`` the shard its leaf stands for."""
    at = rows.select(F.lit(1).cast("long").alias("node"), *[F.col(f"`{c}`") for c in rows.columns])
    for level in tree.levels:
        at = _descend(at, level)
    leaves = rows.sparkSession.createDataFrame(list(tree.leaves.items()), "leaf long, shard int")
    return at.join(F.broadcast(leaves), F.col("node") == F.col("leaf")).drop("node", "leaf")


def with_slots(rows: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without a gap.

    Rows are numbered inside blocks of about 100,000 and shifted by the sizes of
    the shard's earlier blocks, so no task has to hold a shard.
    """
    n_blocks = max(1, ceil(n_rows / SLOT_BLOCK_ROWS)) * 8
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_blocks)))
    sizes = blocked.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id")
    return (
        blocked.withColumn("within", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "block"])
        .withColumn("slot", F.col("offset") + F.col("within"))
        .drop("block", "within", "offset")
    )


def shard_rows(docs: DataFrame, n_shards: int) -> DataFrame:
    """Place every document in one of ``n_shards`` shards of nearly equal bytes and give it a slot there.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. A null text
    counts as empty. Repeated rows get slots of their own.
    """
    narrow = saved(
        points(docs.select("doc_id", "text", "lang")).select(
            "doc_id",
            "size",
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            "dims",
            "text_rank",
            "id_rank",
        ),
        "shard_points",
    )
    total = narrow.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    placed = place(narrow, fit_tree(narrow, (total.size or 1) / n_shards))
    return with_slots(placed.select("doc_id", "size", "text_crc32", "shard"), total.n)


def sharded_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``docs`` in its own columns, plus ``shard``; an input column of that name is replaced."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("doc"),
        *[F.col(c) for c in ("doc_id", "text", "lang")],
    )
    narrow = saved(points(rows).select("size", "dims", "text_rank", "id_rank"), "shard_points")
    total = narrow.agg(F.sum("size").alias("size")).first().size
    return place(points(rows), fit_tree(narrow, (total or 1) / n_shards)).select("doc.*", "shard")
