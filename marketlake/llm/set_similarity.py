"""Documents with nearly the same word shingles, found through a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.repeated_spans import BASE, WordHashes, run_hashes
from marketlake.llm.scratch import broadcast_if_small, row_key, saved

CACHED_WORDS = 300_000
GROUP_SHINGLES = 200_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    for factor in (BASE, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, hashes: WordHashes, shingle: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; with fewer words, of all its words as one."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    return np.unique(mixed(run_hashes(numbers, min(shingle, len(words)))))


def most_differences(size: int, other: int, percent: int) -> int:
    """In how many members two sets of these sizes may differ and still be ``percent`` similar."""
    return (100 - percent) * (size + other) // (100 + percent)


def tokens_of(own: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set such that any two similar, different sets share one at least.

    A set's hashes fall into cells, and each cell's content is a token. Sets that differ in d
    members agree in all cells but d. So the d + 1 fullest cells of one and of the other have a cell in common,
    if ties are broken alike. The number of cells follows from the power of two below the size;
    sets slightly above it also take the cells of the next smaller sizes.
    """
    size, found = len(own), [own[:0]]
    differences = most_differences(size, 100 * size // percent, percent)
    step = size.bit_length()
    for scale in (step, step - 1) if differences else ():
        largest = (1 << scale) - 1
        if size <= 100 * largest // percent:
            cells = 5 * (most_differences(largest, 100 * largest // percent, percent) + 1) // 4 + 1
            cell = ((own >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            content, count = np.zeros(cells, np.uint64), np.bincount(cell, minlength=cells)
            content[cell[first]] = np.add.reduceat(own, first)
            content = mixed(content + mixed(np.arange(cells, dtype=np.uint64) + np.uint64(scale << 32)))
            found.append(content[np.lexsort((content, -count))[: differences + 1]])
    return np.concatenate(found)


def group_links(sets: list[np.ndarray], second: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links by position that connect all similar sets of two groups, or of one if no set is of the ``second``.

    A query reads the union of a group first. Its overlap with the union bounds that with each member, so
    only groups with enough overlap are opened. Links that connect nothing new are left out.
    """
    queries, members = (np.flatnonzero(second), np.flatnonzero(~second)) if second.any() else (np.arange(len(sets)),) * 2
    sizes = np.array([len(sets[m]) for m in members])
    union, places = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
    begins, held = np.cumsum(sizes) - sizes, np.zeros(len(union), np.int64)
    part, links = np.arange(len(sets)), []
    for q in queries.tolist():
        own = sets[q]
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if 100 * len(at) < percent * max(len(own), sizes.min()):
            continue
        held[at] = 1
        shared = np.add.reduceat(held[places], begins)
        held[at] = 0
        near = members[100 * shared >= percent * (len(own) + sizes - shared)]
        parts, first = np.unique(part[near], return_index=True)
        for p, m in zip(parts.tolist(), near[first].tolist(), strict=True):
            if p != part[q]:
                links.append((q, m))
                part[part == p] = part[q]
    return links


def similar_links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all different sets which are at least ``percent`` similar.

    ``sets`` has the ``row`` of each text in ``docs`` with its ``key``, ``n`` and ``tokens``. Sets that share a
    token are put into groups of similar ones by their most shared token, and large
    groups are split. The matrix of tokens and groups tells which groups can hold similar sets. Only
    these meet, at most some 400,000 shingles at a time.
    """
    spread = sets.select(F.explode("tokens").alias("token"), "key").repartition("token")
    often = spread.groupBy("token").agg(F.count("*").alias("times"), F.min("key").alias("least"), F.max("key").alias("most"))
    shared = saved(spread.join(often.where("least < most").select("token", "times"), "token").distinct(), "shared_tokens")
    first = sets.groupBy("key").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    label = shared.groupBy("key").agg(F.max(F.struct("times", "token")).alias("label")).join(first, "key")
    blocks = label.groupBy("label").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    group = F.xxhash64("label", F.pmod(F.xxhash64("key"), "blocks")).alias("grp")
    grouped = saved(label.join(blocks, "label").select("key", "row", group), "groups")
    matrix = saved(shared.select("token", "key").join(grouped, "key").select("token", "grp").distinct(), "token_groups")
    other = matrix.withColumnRenamed("grp", "other")
    several = grouped.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1").select("grp", F.col("grp").alias("other"))
    meets = saved(matrix.join(other, "token").where("grp < other").select("grp", "other").distinct().unionByName(several), "open_groups")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            new = [not (k in seen or seen.add(k)) for k in batch.column(0).to_pylist()]  # rows that repeat id and text
            batch = batch.filter(pa.array(new, pa.bool_()))
            own = [shingle_set(t.as_py().encode(), hashes, shingle).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.binary())], ["key", "grp", "shingles"])
            if len(hashes) > CACHED_WORDS:
                hashes.clear()

    texts = docs.join(broadcast_if_small(grouped), "row").select("key", "grp", "text")
    content = saved(texts.mapInArrow(members, "key long, grp long, shingles binary"), "group_members")
    pair = F.xxhash64("grp", "other").alias("pair")
    pairs = broadcast_if_small(meets)
    one = content.join(pairs, "grp").select(pair, F.lit(False).alias("second"), "key", "shingles")
    two = content.withColumnRenamed("grp", "other").join(pairs, "other").where("grp < other")
    met = one.unionByName(two.select(pair, F.lit(True).alias("second"), "key", "shingles"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            pairs, second, keys = (rows.column(i).to_numpy() for i in range(3))
            sets = [np.frombuffer(s, np.uint64) for s in rows.column(3).to_pylist()]
            edges = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1], True]).tolist()
            out = [(a + i, a + j) for a, b in zip(edges, edges[1:], strict=False) if b - a > 1 for i, j in group_links(sets[a:b], second[a:b], percent)]
            ends = np.array(out, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(keys[ends[:, 0]]), pa.array(keys[ends[:, 1]])], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                waiting.append(part)
                last = part.column(0)[-1]
                if last != waiting[0].column(0)[0]:
                    rows = pa.Table.from_batches(waiting)
                    begin = int(np.flatnonzero(rows.column(0).to_numpy() == last.as_py())[0])
                    yield found(rows.slice(0, begin))
                    waiting = rows.slice(begin).to_batches()
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    return met.repartition("pair").sortWithinPartitions("pair").mapInArrow(links, "a long, b long").distinct()


def similar_groups(docs: DataFrame, shingle: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are linked by steps of at least ``percent`` % Jaccard similarity of their shingles.

    A text's set holds its distinct sequences of ``shingle`` words, or all its words if it has fewer; A-Z
    count as lower case. Shingles are told apart by 64-bit hashes. Returns one row per input row: the id column, ``n_shingles`` and
    ``component``, the smallest id that can be reached, the row's own included. Null ids are ignored in the
    minimum. Texts that are null or without words have an empty set and are linked with nothing.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            keys, counts, tokens = [], [], []
            for text in batch.column(2):
                own = shingle_set((text.as_py() or "").encode(), hashes, shingle)
                key = int(mixed(mixed(own).sum(keepdims=True) + np.uint64(len(own)))[0].view(np.int64)) if len(own) else None
                tokens.append(None if key in seen or key is None else tokens_of(own, percent).view(np.int64))
                seen.add(key)
                keys.append(key)
                counts.append(len(own))
            if len(hashes) > CACHED_WORDS:
                hashes.clear()
            if len(seen) > CACHED_WORDS:
                seen.clear()
            parts = [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(parts, ["id", "row", "key", "n", "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).alias("text"))
    own = saved(texts.mapInArrow(sets, f"id {id_type}, row long, key long, n long, tokens array<long>"), "shingle_sets")
    filled = own.where("key IS NOT NULL")
    roots = saved(connected_components(similar_links(texts.select("row", "text"), filled, shingle, percent)), "set_roots")
    copies = filled.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    copies = copies.join(roots, F.col("key") == F.col("node"), "left").where("copies > 1 OR root IS NOT NULL")
    copies = saved(copies.select("key", "least", F.coalesce("root", "key").alias("root")), "linked_sets")
    least = copies.groupBy("root").agg(F.min("least").alias("component"))
    classes = saved(copies.join(least, "root").select("key", "component"), "set_components")
    return own.join(broadcast_if_small(classes), "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
