"""Passages that repeat the same words over and over, found with a run-length grammar."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15
CHUNK_WORDS = 250_000
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


class Level(NamedTuple):
    """One level of the grammar and how its symbols are held by those of the level above."""

    symbols: np.ndarray
    up: np.ndarray  # for each symbol, the one above that holds it
    down: np.ndarray  # for each symbol above, its first symbol here; then the end
    blocks: bool  # whether symbols above stand for repeats of one symbol, not for pairs


def grammar(text: np.ndarray) -> list[Level]:
    """Levels of a grammar that derives ``text``, the last one held by nothing.

    Alternately replaces every block of equal symbols and every pair of a left and a right symbol
    by a new symbol; each symbol's side is drawn anew for every level. Equal strings get equal
    symbols wherever they begin and end at the same borders. Negative numbers are borders between
    texts: each occurs once and is never replaced.
    """
    levels, symbols, used, turn = [], text, int(text.max(initial=0)) + 1, 0
    while True:
        new = np.r_[True, symbols[1:] != symbols[:-1]]
        if not new.all():
            down = np.flatnonzero(new)
            above, count = symbols[down], np.diff(down, append=len(symbols))
            many = count > 1
            names, which = np.unique(above[many] * (len(text) + 1) + count[many], return_inverse=True)
            above[many] = used + which
            used += len(names)
            levels.append(Level(symbols, np.cumsum(new) - 1, np.append(down, len(symbols)), True))
            symbols = above
        inside = symbols >= 0
        if not (inside[1:] & inside[:-1]).any():
            return [*levels, Level(symbols, symbols[:0], symbols[:0], False)]
        turn += 1
        left = ((symbols + 1).astype(np.uint64) * np.uint64(pow(BASE, turn, 1 << 64)) >> np.uint64(63)).astype(bool)
        pairs = np.flatnonzero(left[:-1] & ~left[1:] & inside[:-1] & inside[1:])
        if len(pairs):
            names, which = np.unique(symbols[pairs] * used + symbols[pairs + 1], return_inverse=True)
            above = symbols.copy()
            above[pairs] = used + which
            used += len(names)
            new = np.ones(len(symbols), bool)
            new[pairs + 1] = False
            levels.append(Level(symbols, np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(symbols)), False))
            symbols = above[new]


def backwards(levels: list[Level]) -> list[Level]:
    """The same grammar, read from the end of the text."""
    sizes = [len(level.symbols) for level in levels]
    turned = [
        Level(level.symbols[::-1], above - 1 - level.up[::-1], size - level.down[::-1], level.blocks)
        for level, size, above in zip(levels, sizes, sizes[1:], strict=False)
    ]
    return [*turned, levels[-1]._replace(symbols=levels[-1].symbols[::-1])]


def common_lengths(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each two different places, how many symbols of the text are equal from there on.

    Climbs the grammar as long as both places agree, passing at most one block or half a pair on each
    level to reach a common border, and then descends to the first difference.
    """
    a, b = one.copy(), other.copy()
    live, stopped = np.arange(len(a)), []
    for level in levels[:-1]:
        x, y = a[live], b[live]
        same = level.symbols[x] == level.symbols[y]
        stops = [live[~same]]
        live, x, y = live[same], x[same], y[same]
        up_x, up_y = level.up[x], level.up[y]
        border = (level.down[up_x] == x) & (level.down[up_y] == y)
        rest_x, rest_y = level.down[up_x + 1] - x, level.down[up_y + 1] - y
        step = np.where(border, 0, np.minimum(rest_x, rest_y))
        a[live], b[live] = x + step, y + step
        climbs = border | (rest_x == rest_y)
        stops.append(live[~climbs])
        stopped.append(np.concatenate(stops))
        live = live[climbs]
        a[live], b[live] = level.up[a[live]], level.up[b[live]]
    top, on = levels[-1].symbols, live
    while len(on := on[top[a[on]] == top[b[on]]]):
        a[on] += 1
        b[on] += 1
    for level, stops in zip(levels[-2::-1], stopped[::-1], strict=True):
        x, y = level.down[a[live]], level.down[b[live]]
        step = (level.symbols[x] == level.symbols[y]).astype(np.int64)
        if level.blocks:
            step *= np.minimum(level.down[a[live] + 1] - x, level.down[b[live] + 1] - y)
        a[live], b[live] = x + step, y + step
        live = np.concatenate([live, stops])
    return a - one


def periodic_places(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a run may be found: every run covers at least one of its own.

    A run of period p has at least 4p words, so one of the places 0, 3p, 6p and so on lies in it with the
    word p further on. That word is equal, and so are two next to it on either side.
    """
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        found = np.flatnonzero(text[: -period : 3 * period] == text[period :: 3 * period]) * (3 * period)
        places.append(found)
        periods.append(np.full(len(found), period))
    place, period = np.concatenate(places or [text[:0]]), np.concatenate(periods or [text[:0]])

    def equal(shift: int) -> np.ndarray:
        at = np.clip(place + shift, 0, len(text) - 1)
        return text[at] == text[np.minimum(at + period, len(text) - 1)]

    likely = (equal(1) & (equal(2) | equal(-1))) | (equal(-1) & equal(-2))
    return place[likely], period[likely]


def runs_of(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``text`` begins and ends with a border, see ``grammar``; no part between borders has more than ``longest`` words.
    """
    place, period = periodic_places(text, longest)
    if not len(place):
        return place, place, place
    levels = grammar(text)
    after = common_lengths(levels, place, place + period)
    before = common_lengths(backwards(levels), len(text) - place, len(text) - place - period)
    start, length = place - before, before + period + after
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)  # a multiple of a run's period finds the same run again
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(texts: list[bytes]) -> tuple[list[list[dict]], list[str]]:
    """Runs of each text and its words without repeats."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(w, len(known)) for own in words for w in own]
    begins = np.cumsum(sizes + 1) - sizes
    text = np.empty(len(numbers) + len(words) + 1, np.int64)
    borders = np.append(begins - 1, len(text) - 1)
    inside = np.ones(len(text), bool)
    inside[borders] = False
    text[borders] = -1 - np.arange(len(borders))
    text[inside] = numbers
    start, length, period = runs_of(text, int(sizes.max()))
    runs: list[list[dict]] = [[] for _ in texts]
    repeats: dict[int, np.ndarray] = {}
    docs = np.searchsorted(begins, start, "right") - 1
    for doc, s, n, p in zip(docs.tolist(), (start - begins[docs]).tolist(), length.tolist(), period.tolist(), strict=True):
        runs[doc].append({"start": s, "length": n, "period": p})
        repeats.setdefault(doc, np.zeros(sizes[doc], bool))[s + p : s + n] = True
    for doc, again in repeats.items():
        words[doc] = [w for w, drop in zip(words[doc], again.tolist(), strict=True) if not drop]
    return runs, [b" ".join(w).decode() for w in words]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of repeated words in each text and keep only its first period.

    Words are what ASCII white space separates. A run is a stretch whose words equal those one
    period further on, at least four periods and six words long, which can't be extended.
    Every task reads its texts in chunks of about 250,000 words, turns each chunk into a
    grammar and looks up in it how far each likely repeat goes on; nothing is shuffled.
    Returns the id column, ``runs`` (``start``, ``length`` and smallest ``period``, by start and period) and
    ``collapsed``, the words outside repeats joined by single spaces, one row per input row.
    Texts that are null, empty or without runs have no runs; null counts as empty.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.binary())
            begin, size = 0, 0
            for i, n in enumerate(pa.compute.binary_length(texts).to_pylist()):
                size += n // 6 + 1
                if size > CHUNK_WORDS or i + 1 == len(texts):
                    runs, kept = _collapsed(texts.slice(begin, i + 1 - begin).to_pylist())
                    found = pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, i + 1 - begin), found, pa.array(kept, pa.string())], ["id", "runs", "collapsed"])
                    begin, size = i + 1, 0

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(collapse, f"id {id_type}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)
