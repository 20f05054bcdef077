"""Language identification by mixtures of character n-gram models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
SMOOTHING = 0.5
EM_STEPS = 8
CHUNK_CHARS = 2_000_000
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter trigrams of each text: text index, hashed trigram and count, sorted by text.

    Texts are lower-cased and whatever lies between two words counts as one space.
    """
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(t) for t in lowered])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:] & ~letter[:-1]
    codes, text, letter = np.where(letter, codes, np.uint32(32))[keep], text[keep], letter[keep]
    if len(codes) < 3:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    inside = letter[1:-1] & (text[:-2] == text[2:])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    bucket = mixed >> np.uint32(32 - BUCKET_BITS)
    keys = np.sort(((text[1:-1] << np.uint32(BUCKET_BITS)) | bucket)[inside])
    if not len(keys):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first].astype(np.int64)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1), counts


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive slices of about two million characters, each with its first index."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= CHUNK_CHARS or i - start >= 30_000 or i + 1 == len(texts):
            yield start, [x or "" for x in texts[start : i + 1]]
            start, size = i + 1, 0


@dataclass(frozen=True)
class Profiles:
    """Trigram probabilities of each known language, relative to an even spread over buckets."""

    languages: list[str]
    odds: np.ndarray


def fit_profiles(labelled: DataFrame, text: Column, lang: Column) -> Profiles:
    """Count the trigrams of every labelled text and turn them into one profile per language.

    Rows without a text or language are skipped. Tasks sum their own counts first,
    so the shuffle and what comes to the driver are bounded by languages times
    65,536 buckets, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for start, part in _chunks(texts):
                at, bucket, n = trigrams(part)
                own = langs[start : start + len(part)]
                for name in set(own):
                    hit = (own == name)[at] if len(at) else np.zeros(0, bool)
                    total = sums.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                    total += np.bincount(bucket[hit], n[hit], len(total)).astype(np.int64)
        for name, total in sums.items():
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(full), pa.string()), pa.array(full.astype(np.int32)), pa.array(total[full])],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select(text.alias("text"), lang.cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counted = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    odds = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    for i, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        odds[i, own["bucket"].to_numpy()] += own["n"].to_numpy()
    odds *= odds.shape[1] / odds.sum(axis=1, keepdims=True)
    return Profiles(languages, odds.astype(np.float32))


def _expectation_maximisation(
    share: np.ndarray, odds: np.ndarray, count: np.ndarray, text: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the language shares of each text; a share of zero stays zero. Returns shares and log likelihoods."""
    total = np.add.reduceat(count, first)
    for _ in range(EM_STEPS):
        part = odds * share[:, text]
        part *= count / part.sum(axis=0)
        share = np.add.reduceat(part, first, axis=1) / total
    return share, np.add.reduceat(np.log((odds * share[:, text]).sum(axis=0)) * count, first)


def infer_mixtures(texts: list[str], profiles: Profiles, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text (texts by languages), and whether it has letters at all.

    Starts from the single likeliest language. The next language, in order of the
    shares that all languages together would get, joins as long as it raises the
    log likelihood by more than ``penalty`` times the log of the trigram count.
    """
    shares = np.zeros((len(texts), len(profiles.languages)), np.float32)
    at, bucket, n = trigrams(texts)
    known = np.zeros(len(texts), bool)
    if not len(at) or not profiles.languages:
        return shares, known
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    rows = at[first]
    known[rows] = True
    text = np.repeat(np.arange(len(rows)), np.diff(np.r_[first, len(at)]))
    odds, count = profiles.odds[:, bucket], n.astype(np.float32)
    alone = np.add.reduceat(np.log(odds) * count, first, axis=1)
    best, score = alone.argmax(axis=0), alone.max(axis=0)
    chosen = np.zeros(alone.shape, np.float32)
    chosen[best, np.arange(len(rows))] = 1
    together, _ = _expectation_maximisation(np.full(alone.shape, 1 / len(alone), np.float32), odds, count, text, first)
    cost = penalty * np.log(np.add.reduceat(count, first) + 1)
    growing = np.arange(len(rows))
    for _ in range(1, len(profiles.languages)):
        candidate = np.where(chosen[:, growing] > 0, -1, together[:, growing])
        tried = chosen[:, growing] > 0
        tried[candidate.argmax(axis=0), np.arange(len(growing))] = True
        slot = np.full(len(rows), -1)
        slot[growing] = np.arange(len(growing))
        use = slot[text] >= 0
        own = slot[text[use]]
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        even = tried / tried.sum(axis=0)
        share, likelihood = _expectation_maximisation(even.astype(np.float32), odds[:, use], count[use], own, starts)
        better = likelihood - score[growing] > cost[growing]
        chosen[:, growing[better]] = share[:, better]
        score[growing[better]] = likelihood[better]
        growing = growing[better]
        if not len(growing):
            break
    shares[rows] = chosen.T
    return shares, known


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text", name: str = "language", penalty: float = 3.0) -> DataFrame:
    """Add the struct ``name`` to every row: ``lang``, its ``share`` of the text, and the text's ``languages``.

    ``lang`` is the language with the largest share. A text that is null or has no
    letters, and every text when no labelled one was given, is ``und`` with share 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang string, share double, languages array<string>>")
    def mixture(column: pa.Array) -> pa.Array:
        known_profiles = shared.value
        names, out = np.array(known_profiles.languages, object), []
        for _, part in _chunks(column.to_pylist()):
            shares, known = infer_mixtures(part, known_profiles, penalty)
            for share, ok in zip(shares, known, strict=True):
                if ok:
                    top = share.argmax()
                    out.append({"lang": names[top], "share": min(1.0, float(share[top])), "languages": list(names[share > 0])})
                else:
                    out.append({"lang": UNKNOWN, "share": 0.0, "languages": []})
        return pa.array(out, pa.struct([("lang", pa.string()), ("share", pa.float64()), ("languages", pa.list_(pa.string()))]))

    return docs.withColumn(name, mixture(F.col(text_col)))
