"""Mix sources to target weights by hash thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.budgets import budget_thresholds, hash_rank
from marketlake.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Share:
    """What a mix takes of one source: whole passes, and once more every document ranked below ``threshold``."""

    source: str | None
    size: int
    target: float
    passes: int
    threshold: int


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], max_repeats: int) -> dict[str | None, float]:
    """Divide the total size among the sources by weight, none above ``max_repeats`` times its own size.

    Sources in code-point order, null last, take the weights in turn, repeating. What a
    full source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    open_sources, left = set(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> list[Share]:
    """Plan how often each document of each source is taken; one entry per source.

    ``sized`` has ``source``, ``size`` and ``rank`` per document. The words of a
    source are summed by ranges of the rank, and only the range in which the budget
    ends is refined, so the cut is exact to about half a document without a sort.
    """
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, max_repeats)
    passes = {s: min(max_repeats, int(targets[s] // totals[s])) if totals[s] else 0 for s in totals}
    needs = {s: targets[s] - passes[s] * totals[s] if passes[s] < max_repeats else 0.0 for s in totals}
    rows = sized.select(F.col("source").alias("grp"), "rank", F.col("size").alias("weight"))
    cuts = budget_thresholds(rows, needs)
    return [Share(s, totals[s], targets[s], passes[s], cuts[s]) for s in totals]


def with_copies(docs: DataFrame, plan: list[Share], source: Column, rank: Column) -> DataFrame:
    """``docs`` with the struct ``mix``: source size and target, and how many copies the mix takes of the row."""
    shares = docs.sparkSession.createDataFrame(
        [(s.source, s.size, s.target, s.passes, s.threshold) for s in plan],
        "mix_source string, source_size long, target double, passes long, threshold long",
    )
    extra = (rank < F.col("threshold")).cast("long")
    mix = F.struct("source_size", "target", (F.col("passes") + extra).alias("copies")).alias("mix")
    return docs.join(F.broadcast(shares), source.eqNullSafe(F.col("mix_source"))).select(
        *[docs[c] for c in docs.columns], mix
    )


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One narrow row per document, written once: id, source, size in words and hash rank.

    The rank depends on id and text only, so reruns and other partitionings agree.
    """
    return saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            count_words(F.col(text_col)).alias("size"),
            hash_rank(F.col(id_col), F.col(text_col)).alias("rank"),
        ),
        "mix_sizes",
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents of the mix, in their own columns; a document taken n times comes n times.

    ``docs`` needs the columns ``doc_id``, ``text`` and ``source``; other columns are
    kept as they are, whatever their names. Documents without a source form a source
    of their own, and documents without words add nothing to it. An empty table gives an
    empty mix.
    """
    plan = plan_mix(mix_sizes(docs), weights, max_repeats)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rank = hash_rank(F.col("doc.doc_id"), F.col("doc.text"))
    taken = with_copies(rows, plan, F.col("doc.source").cast("string"), rank)
    copies = F.expr("sequence(1L, mix.copies)")
    return taken.where("mix.copies > 0").select("doc", F.explode(copies).alias("copy")).select("doc.*")
