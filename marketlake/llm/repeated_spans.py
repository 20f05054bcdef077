"""Removal of long word sequences that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import row_key, saved

BASE = 0x9E3779B97F4A7C15
NODE_WORDS = 10
CACHED_WORDS = 500_000
CHUNK_WORDS = 500_000
CROWDED_ROWS = 100_000
LATER, EARLIER, ALONE = 0, 1, 2


class WordHashes(dict):
    """64-bit hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, built from runs of doubling length."""
    block, size, out, done = values, 1, None, 0
    count = len(values) - length + 1
    while True:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        if length & size:
            out = block if out is None else out[: len(values) - done - size + 1] * factor + block[done:]
            done += size
        if done == length:
            out = out[:count] ^ (out[:count] >> np.uint64(32))
            return out * np.uint64(BASE)
        block = block[:-size] * factor + block[size:]
        size *= 2


def run_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of ``length`` consecutive values."""
    size, least = 1, values
    while 2 * size <= length:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(values) - length + 1
    return np.minimum(least[:count], least[length - size :][:count])


def _path_pieces(keys: np.ndarray, texts: list[bytes], hashes: WordHashes, window: int) -> pa.RecordBatch | None:
    """Cut each document's path of windows where the node changes that its windows belong to."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    flat = np.fromiter((hashes[w] for own in words for w in own), np.uint64, int(sizes.sum()))
    if len(flat) < window:
        return None
    doc = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = np.flatnonzero(doc[: len(flat) - window + 1] == doc[window - 1 :])
    if not len(inside):
        return None
    marks = run_hashes(flat, window)[inside]
    short = min(NODE_WORDS, window)
    node = run_minima(run_hashes(flat, short), window - short + 1)[inside]
    doc, at = doc[inside], at[inside]
    first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (doc[1:] != doc[:-1])])
    edges = pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer((np.r_[first, len(at)] * 8).astype(np.int32)), pa.py_buffer(marks)]
    )
    return pa.RecordBatch.from_arrays(
        [pa.array(node[first].view(np.int64)), pa.array(keys[doc[first]]), pa.array(at[first].astype(np.int32)), edges],
        ["node", "key", "start", "edges"],
    )


def _repeated(key: np.ndarray, start: np.ndarray, edges: list[bytes]) -> tuple[np.ndarray, ...]:
    """Link each edge of whole nodes to the occurrence before it, by key and place.

    Rows come sorted by key and start. Returns runs of edges whose earlier occurrences follow each
    other too: document key, first window, number of windows, and the earlier key and first window.
    """
    sizes = np.array([len(e) // 8 for e in edges])
    edge = np.frombuffer(b"".join(edges), np.uint64)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    at = start[piece] + np.arange(len(edge)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(edge, kind="stable")
    same = edge[order][1:] == edge[order][:-1]
    later, earlier = order[1:][same], order[:-1][same]
    order = np.argsort(later)
    later, earlier = later[order], earlier[order]
    follows = (np.diff(later) == 1) & (np.diff(earlier) == 1) & (np.diff(piece[later]) == 0) & (np.diff(piece[earlier]) == 0)
    first = np.flatnonzero(np.r_[np.ones(min(len(later), 1), bool), ~follows])
    n = np.diff(np.r_[first, len(later)])
    later, earlier = later[first], earlier[first]
    return key[piece[later]], at[later], n, key[piece[earlier]], at[earlier]


def _paths(start: np.ndarray, n: np.ndarray, partner: np.ndarray, partner_start: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join one document's links end to end where both occurrences go on; same columns."""
    shift = partner_start - start
    order = np.lexsort((start, shift, partner, side))
    start, n, partner, partner_start, side, shift = (x[order] for x in (start, n, partner, partner_start, side, shift))
    goes_on = (start[1:] == start[:-1] + n[:-1]) & (shift[1:] == shift[:-1]) & (partner[1:] == partner[:-1]) & (side[1:] == side[:-1])
    first = np.flatnonzero(np.r_[True, ~goes_on])
    return start[first], np.add.reduceat(n, first), partner[first], partner_start[first], side[first]


def _confirmed(links: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Of linked windows, those whose words do occur twice: ``key``, ``start`` and ``n``.

    Both documents of a link join its neighbours into the same path and send the path's words to
    where they are compared. If they differ, or a window has no link, its own words
    are counted. Rows that repeat a document send the same path twice, which confirms it.
    """
    own = links.groupBy("key").agg(F.collect_set(F.struct("start", "n", "partner", "partner_start", "side")).alias("links"))

    def spoken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
        names = ["later", "later_start", "earlier", "earlier_start", "key", "start", "n", "words"]
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words = text.as_py().encode().split()
                paths = _paths(*(found.values.field(i).to_numpy().astype(np.int64) for i in range(5)))
                for start, n, partner, partner_start, side in zip(*(x.tolist() for x in paths), strict=True):
                    ends = (key, start), (partner, partner_start)
                    later, earlier = ends[::-1] if side == EARLIER else ends
                    row = (*later, *earlier, key, start, n, b" ".join(words[start : start + n + window - 1]))
                    for column, value in zip(out, row, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)

    path = ["later", "later_start", "earlier", "earlier_start"]
    sent = docs.join(own, "key").select("key", "text", "links")
    sent = sent.mapInArrow(spoken, "later long, later_start int, earlier long, earlier_start int, key long, start int, n int, words string")
    met = sent.groupBy(*path).agg(F.collect_list(F.struct("key", "start", "n", "words")).alias("ends"))
    equal = (F.size("ends") > 1) & (F.size(F.array_distinct("ends.words")) == 1)
    bare = F.transform("ends", lambda e: e.withField("words", F.lit(None).cast("string")))
    met = saved(met.select(equal.alias("equal"), F.when(equal, bare).otherwise(F.col("ends")).alias("ends")), "compared_paths")
    sure = met.where("equal").select(F.inline("ends")).select("key", "start", "n")

    doubtful = met.where("NOT equal").select(F.inline("ends")).withColumn("words", F.split("words", " "))
    doubtful = doubtful.select("key", "start", "words", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("offset"))
    place = F.struct("key", (F.col("start") + F.col("offset")).alias("start")).alias("place")
    doubtful = doubtful.select(place, F.array_join(F.slice("words", F.col("offset") + 1, window), " ").alias("words"))
    single = doubtful.groupBy("words").agg(F.min("place").alias("place"), F.max("place").alias("last")).where("place = last")
    counted = doubtful.select("place").join(single.select("place"), "place", "left_anti").select("place.*", F.lit(1).alias("n"))
    return sure.unionByName(counted)


def repeated_windows(docs: DataFrame, key: Column, text: Column, window: int, crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """Find every window of ``window`` words whose sequence starts anywhere else too.

    Windows are the edges of a de Bruijn graph over the corpus. Each belongs to the
    node with the smallest hash among its runs of ten words, so equal windows
    meet at one node, and a document's path through the graph shuffles as few long
    pieces, not as one row per word. At its node each edge is linked to the occurrence
    before it with the same 64-bit hash; links that continue each other across nodes are joined
    into paths, and a path counts only if its words are equal in both places. Returns ``key``,
    ``start`` (first word of the first window) and ``n`` (number of consecutive windows);
    windows can be in several rows.

    A node with more than ``crowded_rows`` pieces, as a passage common to a large part of
    the corpus has, isn't held in one task: its edges are counted by a combinable
    aggregate and joined back, and so are the words of those that occur again.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, begin, size = batch.column(0).to_numpy(), 0, 0
            lengths = batch.column(1).cast(pa.binary())
            texts = lengths.to_pylist()
            for i, t in enumerate(texts):
                size += len(t) // 6
                if size > CHUNK_WORDS or i + 1 == len(texts):
                    out = _path_pieces(keys[begin : i + 1], texts[begin : i + 1], hashes, window)
                    begin, size = i + 1, 0
                    if out is not None:
                        yield out
                    if len(hashes) > CACHED_WORDS:
                        hashes.clear()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "n", "partner", "partner_start", "node", "edges"]

        def done(part: pa.Table) -> pa.RecordBatch:
            columns = [part.column(i).to_numpy() for i in range(3)]
            key, start, n, partner, partner_start = _repeated(*columns[1:], part.column(3).to_pylist())
            places = [pa.array(x.astype(np.int32)) for x in (start, n, partner_start)]
            none = pa.nulls(len(key), pa.int64()), pa.nulls(len(key), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(key), *places[:2], pa.array(partner), places[2], *none], names)

        def passed_on(part: pa.Table) -> Iterator[pa.RecordBatch]:
            for b in part.to_batches():
                marks = pa.array([np.frombuffer(e, np.int64) for e in b.column(3).to_pylist()], pa.list_(pa.int64()))
                none = pa.nulls(len(b), pa.int32()), pa.nulls(len(b), pa.int64()), pa.nulls(len(b), pa.int32())
                yield pa.RecordBatch.from_arrays([b.column(1), b.column(2), *none, b.column(0), marks], names)

        waiting: pa.Table | None = None
        crowded = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            nodes = waiting.column(0).to_numpy()
            if crowded is not None:
                rest = int(np.searchsorted(nodes, crowded, "right"))
                yield from passed_on(waiting.slice(0, rest))
                waiting, nodes = waiting.slice(rest), nodes[rest:]
                if not len(nodes):
                    continue
                crowded = None
            last = int(np.searchsorted(nodes, nodes[-1]))
            if last:
                yield done(waiting.slice(0, last))
                waiting = waiting.slice(last)
            if len(waiting) > crowded_rows:
                crowded = nodes[-1]
                yield from passed_on(waiting)
                waiting = None
        if waiting is not None and len(waiting):
            yield done(waiting)

    texts = docs.select(key.alias("key"), text.alias("text")).where("text IS NOT NULL")
    cut = texts.mapInArrow(pieces, "node long, key long, start int, edges binary")
    schema = "key long, start int, n int, partner long, partner_start int, node long, edges array<long>"
    met = saved(cut.repartition("node").sortWithinPartitions("node", "key", "start").mapInArrow(shared, schema), "repeated_edges")
    spread = met.where("node IS NOT NULL").select("node", "key", "start", F.posexplode("edges").alias("offset", "edge"))
    often = spread.groupBy("node", "edge").agg(F.count("*").alias("times")).where("times > 1")
    place = F.col("start") + F.col("offset")
    again = spread.join(often, ["node", "edge"]).select("key", place.alias("start"), F.lit(1).alias("n"))
    alone = again.select("*", F.col("key").alias("partner"), F.col("start").alias("partner_start"), F.lit(ALONE).alias("side"))
    here = F.struct("key", "start", "n", "partner", "partner_start", F.lit(LATER).alias("side"))
    there = F.struct(F.col("partner").alias("key"), F.col("partner_start").alias("start"), "n", F.col("key").alias("partner"), F.col("start").alias("partner_start"), F.lit(EARLIER).alias("side"))
    links = met.where("node IS NULL").select(F.inline(F.array(here, there)))
    return _confirmed(links.unionByName(alone), texts, window)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``window`` words whose sequence starts anywhere else too.

    Words are what ASCII white space separates, taken as they are. Windows are judged on
    the input, so every copy of a repeated passage goes, also two copies in one
    document. Returns the id column, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces, one row per input row. A null text has no
    words. Repeated rows are copies of each other like any other rows.
    """
    key = row_key(F.col(id_col), F.col(text_col))
    found = repeated_windows(docs, key, F.col(text_col), window)
    spans = found.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    first, n = starts.values.to_numpy().astype(np.int64), counts.values.to_numpy()
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + n + window - 1, -1)
                    words = [w for w, covered in zip(words, np.cumsum(depth).tolist(), strict=False) if not covered]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            counts = [pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    joined = texts.join(spans, "key", "left").select("id", "text", "starts", "counts")
    return joined.mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
