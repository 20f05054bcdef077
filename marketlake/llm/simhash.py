"""Near-duplicate groups by SimHash fingerprints and pigeonring candidate search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.scratch import saved

SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case. A text of fewer words than a shingle has one shingle of
    all its words. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in column], np.uint64).view(np.int64))

    return simhash(text)


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the ``max_bits + 1`` segments that a fingerprint is cut into."""
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def ring_masks(max_bits: int) -> list[int]:
    """One mask per bit: its segment without the bit, and the whole segment before it on the ring.

    If two fingerprints differ in at most ``max_bits`` bits, then some chain of
    consecutive segments keeps its running sum of differences within its
    proportional share of ``max_bits`` at every length: none in its first segment and at
    most one in its first two. So the two agree under one of these masks at least.
    """
    ring = _ring(max_bits)
    masks = []
    for i, (start, width) in enumerate(ring):
        before_start, before_width = ring[i - 1]
        before = ((1 << before_width) - 1) << before_start
        own = ((1 << width) - 1) << start
        masks += [(before if len(ring) > 1 else 0) | own & ~(1 << bit) for bit in range(start, start + width)]
    return masks


def within(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differing-bit patterns have at most ``max_bits`` bits set.

    Only patterns with a chain of three segments that keeps within its proportional
    budget at every length get the full count.
    """
    parts = [np.bitwise_count(differences >> np.uint64(s) & np.uint64((1 << w) - 1)) for s, w in _ring(max_bits)]
    viable = np.zeros(len(differences), bool)
    for first in range(len(parts)):
        chain, running = np.ones(len(differences), bool), np.zeros(len(differences), np.uint8)
        for length in range(1, min(3, len(parts)) + 1):
            running = running + parts[(first + length - 1) % len(parts)]
            chain &= running <= length * max_bits // len(parts)
        viable |= chain
    viable[viable] = np.bitwise_count(differences[viable]) <= max_bits
    return viable


def spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``max_bits`` of each other among ``members``, at most one per member.

    Each member is compared only with those that no link has reached yet, so a dense
    group costs little more than its size, and its pairs are never listed.
    """
    waiting, reached = members, members[:0]
    while len(waiting) or len(reached):
        if len(reached):
            one, reached = reached[0], reached[1:]
        else:
            one, waiting = waiting[0], waiting[1:]
        if not len(waiting):
            return
        near = within(waiting ^ one, max_bits)
        if near.any():
            yield np.full(near.sum(), one), waiting[near]
            reached = np.r_[reached, waiting[near]]
            waiting = waiting[~near]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints in ``prints`` (``print``, distinct) within ``max_bits`` bits.

    Fingerprints that agree under a ring mask meet in one sorted run. Runs are read as a
    stream of 8-byte numbers, and each yields at most one link per member.
    """
    masks = ring_masks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)]))
    spread = prints.select("print", keys.alias("key")).select(F.xxhash64("key.mask", "key.part").alias("key"), "print")
    runs = spread.repartition("key").sortWithinPartitions("key", "print")

    def found(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        """Links of all complete runs of equal keys."""
        edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
        start, size = edge[:-1], np.diff(edge)
        two = start[size == 2]
        close = within(value[two] ^ value[two + 1], max_bits)
        links = [(value[two[close]], value[two[close] + 1])]
        for s, n in zip(start[size > 2], size[size > 2], strict=True):
            links += spanning_links(value[s : s + n], max_bits)
        both = np.unique(np.stack([np.concatenate([x[i] for x in links]) for i in (0, 1)]), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            if parts[-1][0][-1] != parts[0][0][0]:
                key, value = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                last = np.searchsorted(key, key[-1])
                parts = [(key[last:], value[last:])]
                yield found(key[:last], value[:last])
        if parts:
            yield found(*(np.concatenate([p[i] for p in parts]) for i in (0, 1)))

    return runs.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: Column, text: Column, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``key``, ``fingerprint`` (64-bit number) and
    ``component`` (smallest key that can be reached, the row's own included). Equal
    fingerprints are handled once, whatever the number of copies. Texts that are null
    or without words have fingerprint 0 and are linked like any other. Null keys are
    ignored in the minimum, unless a group has no other.
    """
    own = saved(docs.select(key.alias("key"), fingerprints(text, shingle).alias("print")), "fingerprints")
    distinct = saved(own.groupBy("print").agg(F.min("key").alias("key")), "distinct_fingerprints")
    roots = saved(connected_components(near_links(distinct.select("print"), max_bits)), "fingerprint_roots")
    linked = distinct.join(roots, F.col("print") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("key").alias("component"))
    component = saved(linked.join(least, "root").select("print", "component"), "components")
    groups = distinct.join(component, "print", "left").select("print", F.coalesce("component", "key").alias("component"))
    return own.join(groups, "print").select("key", F.col("print").alias("fingerprint"), "component")


def first_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    Any other columns are kept. Rows that repeat each other in every column count as one.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64(*columns).alias("row"))
    stays = near_duplicates(docs, key, F.col("text"), shingle, max_bits).select(F.col("component").alias("stays")).distinct()
    rows = docs.select(F.struct(*columns).alias("doc"), key.alias("key"))
    again = Window.partitionBy("key").orderBy("key")
    kept = rows.join(saved(stays, "kept_keys"), F.col("key") == F.col("stays"))
    return kept.withColumn("copy", F.row_number().over(again)).where("copy = 1").select("doc.*")
