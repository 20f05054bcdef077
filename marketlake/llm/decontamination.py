"""Benchmark passages in documents, found by spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import broadcast_if_small, row_key, saved

# Word positions that a seed reads, by the fewest words of the items they serve; it ignores
# those between. Wherever a fifth of an item's words is replaced, at least one of its masks
# fits somewhere between the replaced ones.
MASKS = {
    1: ((0,),),
    2: ((0, 1),),
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)),
    8: ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7)),
}
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters, with the marks on them.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]\p{M}*)"
WINDOW = 13
LEAST_WORDS = 8  # items with fewer words also occur by chance, so they don't make a longer text unfit
SIMILARITY = 0.8


def words_of(text: Column) -> Column:
    """Lower-case words of letters, marks and digits; in scripts without spaces each letter is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")


def _seeds(rows: DataFrame, sizes: list[int], size: Column | None = None) -> DataFrame:
    """One row per mask and place of ``words``: the other columns, ``place`` and the ``seed`` found there.

    Takes the masks of ``sizes``, or of each row only those of its own ``size``.
    """
    others = [c for c in rows.columns if c != "words"]
    places = rows.select(*others, "words", F.posexplode("words").alias("place", "first"))

    def under(least: int, mask: tuple[int, ...]) -> Column:
        read = [F.get("words", F.col("place") + offset) for offset in mask]
        fits = F.col("place") + mask[-1] < F.size("words")
        number = sum(1 << offset for offset in mask)
        return F.when(fits if size is None else fits & (size == least), F.xxhash64(F.lit(number), *read))

    seeds = F.array(*[under(least, mask) for least in sizes for mask in MASKS[least]])
    return places.select(*others, "place", F.explode(seeds).alias("seed")).where("seed IS NOT NULL")


def _agreement(item: Column, words: Column, start: Column) -> Column:
    """How an item agrees with the words from ``start`` on: ``n_equal`` in all and ``best`` among 13 in a row."""
    skipped = F.greatest(-start, F.lit(0))
    pairs = F.arrays_zip(
        F.slice(item, skipped + 1, F.size(item)).alias("item"),
        F.slice(words, start + skipped + 1, F.size(item) - skipped).alias("word"),
    )

    def add(sums: Column, pair: Column) -> Column:
        equal = F.coalesce(pair["item"] == pair["word"], F.lit(False)).cast("int")
        last = (F.shiftleft(sums["last"], 1) + equal).bitwiseAND((1 << WINDOW) - 1)
        return F.struct(
            last.alias("last"),
            F.greatest(sums["best"], F.bit_count(last)).alias("best"),
            (sums["n_equal"] + equal).alias("n_equal"),
        )

    none = F.lit(0)
    return F.aggregate(pairs, F.struct(none.alias("last"), none.alias("best"), none.alias("n_equal")), add)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with some words replaced or none.

    Seeds of both sides are joined; each hit fixes how item and document lie against each
    other. There, the document counts as holding the item if among some 13 consecutive
    words of the item (all, if it has fewer) 80% or more are equal. A passage with an
    inserted word is found by either side of it that has 11 words or more.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns one row per document row and item, for the best place:
    ``key`` (of the document row), ``doc_id``, ``item_id``, ``start`` (word of the document at
    which the item begins, from 0; negative if its beginning is missing), ``n_equal``
    words and ``similarity`` over the whole item. Texts without words
    match nothing. Items of fewer than five words must be there as they are. Repeated document rows count once. Each text without an ``item_id`` is an
    item of its own. Items of fewer than ``least_words`` words count only where they are the whole text.

    Seeds of the benchmark and the documents with hits are counted before their joins
    and only broadcast up to a million rows; beyond that, both sides are shuffled.
    """
    key = row_key(F.col("doc_id"), F.col("text")).alias("key")
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = saved(items.withColumn("item_key", row_key(F.col("item_id"), F.col("words"))), "benchmark_words")
    size = F.greatest(*[F.when(F.size("words") >= least, least) for least in MASKS])
    sizes = sorted(r[0] for r in items.where(F.size("words") > 0).select(size).distinct().collect()) or [max(MASKS)]
    sized = items.select("item_key", F.size("words").alias("n"), "words")
    item_seeds = saved(_seeds(sized, sizes, size).withColumnRenamed("place", "item_place"), "benchmark_seeds")
    texts = docs.where("text IS NOT NULL")
    hits = _seeds(texts.select(key, words_of(F.col("text")).alias("words")), sizes).join(broadcast_if_small(item_seeds), "seed")
    hits = saved(hits.select("key", "item_key", "n", (F.col("place") - F.col("item_place")).alias("start")).distinct(), "seed_hits")

    of_doc = saved(hits.groupBy("key").agg(F.collect_list(F.struct("item_key", "n", "start")).alias("hits")), "document_hits")
    placed = texts.select(key, "doc_id", "text").join(broadcast_if_small(of_doc), "key")
    placed = placed.select("key", "doc_id", words_of(F.col("text")).alias("words"), "hits")

    def passage(hit: Column) -> Column:
        words = F.slice("words", F.greatest(hit["start"], F.lit(0)) + 1, hit["n"] + F.least(hit["start"], F.lit(0)))
        whole = (F.size("words") == hit["n"]).alias("whole")
        return F.struct(hit["item_key"].alias("item_key"), hit["start"].alias("start"), words.alias("passage"), whole)

    placed = placed.select("key", "doc_id", F.inline(F.transform("hits", passage)))
    items = items.withColumnRenamed("words", "item")
    agreement = _agreement(F.col("item"), F.col("passage"), F.least(F.col("start"), F.lit(0))).alias("found")
    unnamed = F.when(F.col("item_id").isNull(), F.col("item_key")).alias("unnamed")
    judged = placed.join(items, "item_key").select("key", "doc_id", "item_id", unnamed, "start", F.size("item").alias("n"), "whole", agreement)
    judged = judged.where((F.col("n") >= least_words) | F.col("whole"))
    judged = judged.where(F.col("found.best") >= SIMILARITY * F.least(F.lit(WINDOW), F.col("n")))
    best = F.max(F.struct("found.n_equal", (-F.col("start")).alias("back"), "n")).alias("best")
    return judged.groupBy("key", "doc_id", "item_id", "unnamed").agg(best).select(
        "key",
        "doc_id",
        "item_id",
        (-F.col("best.back")).alias("start"),
        F.col("best.n_equal").alias("n_equal"),
        (F.col("best.n_equal") / F.col("best.n")).alias("similarity"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, in their own columns.

    A document stays if all it holds is an item of fewer than eight words within a longer text.
    """
    found = saved(contaminated(docs, benchmark, LEAST_WORDS).select("key").distinct(), "contaminated_rows")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(broadcast_if_small(found), row_key(F.col("doc.doc_id"), F.col("doc.text")) == F.col("key"), "left_anti").select("doc.*")
