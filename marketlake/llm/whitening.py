"""Whitened principal components of embeddings, from an exact covariance of bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import saved

PLANE_ROWS = 1 << 14
LIMB_BITS = 32
PROJECTED = "id {}, component int, n long, deviation decimal(38,0), whitened double, explained double"


def whole_numbers(vector: Column, steps: int) -> Column:
    """Each entry in whole steps, rounded down; null unless all entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(steps) * c.cast("double"))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; missing last entries are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Vectors of all batches in blocks that fill the words of a bit plane."""
    waiting: list[pa.Array] = []
    for batch in batches:
        waiting += [batch.column(0).slice(i, PLANE_ROWS) for i in range(0, len(batch), PLANE_ROWS)]
        if sum(map(len, waiting)) >= PLANE_ROWS:
            yield pa.concat_arrays(waiting)
            waiting = []
    if waiting:
        yield pa.concat_arrays(waiting)


def cross_products(rows: np.ndarray, bits: np.ndarray) -> dict[int, np.ndarray]:
    """Sums over the rows of all products of two columns, as matrices to be weighted by powers of two.

    ``rows`` holds numbers from 0, those of column j below ``2**bits[j]``. Bit b of column j
    becomes a plane, one bit per row in words of 64. The rows in which two bits are both set are
    counted by AND and popcount, and weigh 2 to the sum of the bits' places.
    """
    column = np.repeat(np.arange(len(bits)), bits)
    place = np.arange(len(column)) - np.repeat(np.cumsum(bits) - bits, bits)
    planes = np.zeros((len(column), -(-len(rows) // 64) * 8), np.uint8)
    for i, (j, b) in enumerate(zip(column.tolist(), place.tolist(), strict=True)):
        packed = np.packbits((rows[:, j] >> np.uint64(b) & np.uint64(1)).astype(np.uint8))
        planes[i, : len(packed)] = packed
    words, sums = planes.view(np.uint64), {}
    for i, (j, b) in enumerate(zip(column.tolist(), place.tolist(), strict=True)):
        both = np.bitwise_count(words[i] & words).sum(axis=1, dtype=np.int64)
        limb, shift = np.divmod(b + place, LIMB_BITS)
        for k in np.unique(limb).tolist():
            own = limb == k
            np.add.at(sums.setdefault(k, np.zeros((len(bits), len(bits)), np.int64))[j], column[own], both[own] << shift[own])
    return sums


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of ``vectors`` (whole numbers), their sums and greatest sizes per dimension, and n * n * covariance.

    All numbers are exact. Each task sends sums per dimension and pair of dimensions, never rows.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x = _matrix(block, width)
            high, low = x >> 32, x & 0xFFFFFFFF
            parts = [np.arange(width), x.min(axis=0), x.max(axis=0), high.sum(axis=0), low.sum(axis=0), np.full(width, len(x))]
            yield pa.RecordBatch.from_arrays([pa.array(p.astype(np.int64)) for p in parts], ["j", "least", "most", "high", "low", "n"])

    found = vectors.select("x").mapInArrow(ranges, "j long, least long, most long, high long, low long, n long").groupBy("j")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low", "n")]
    found = found.agg(F.min("least").alias("least"), F.max("most").alias("most"), *exact).orderBy("j").collect()
    if not found:
        return 0, *[np.zeros(0, object)] * 2, np.zeros((0, 0), object)
    n = int(found[0].n)
    least, most = (np.array([int(r[c]) for r in found], object) for c in ("least", "most"))
    sums = np.array([(int(r.high) << 32) + int(r.low) for r in found], object)
    bits = np.array([(int(b) - int(a)).bit_length() for a, b in zip(least, most, strict=True)])
    base = least.astype(np.int64).astype(np.uint64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            rows = _matrix(block, width).astype(np.uint64) - base
            for limb, total in cross_products(rows, bits).items():
                j, k = np.nonzero(np.triu(total))
                parts = [pa.array(j), pa.array(k), pa.array(np.full(len(j), limb)), pa.array(total[j, k])]
                yield pa.RecordBatch.from_arrays(parts, ["j", "k", "limb", "total"])

    crossed = vectors.select("x").mapInArrow(products, "j long, k long, limb long, total long")
    crossed = crossed.groupBy("j", "k", "limb").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
    cross = np.zeros((width, width), object)
    for r in crossed:
        cross[r.j, r.k] += int(r.total) << LIMB_BITS * r.limb
    cross = np.triu(cross) + np.triu(cross, 1).T
    shifted = sums - n * least
    return n, sums, np.maximum(abs(least), abs(most)), n * cross - np.outer(shifted, shifted)


def whitened(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project each vector on the leading principal components, scaled to variance 1.

    Entries count in whole steps of ``1 / steps``. Rows whose vector is null or has a null, infinite or NaN
    entry are left out; missing last entries of shorter vectors count as 0. The mean and the
    covariance are those of the distinct vectors, so copies have no weight. The covariance is an exact
    whole number until its eigenvectors are taken. Returns one row per remaining row and
    component: the id column, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (n squared times the squared distance to the mean, exact; null beyond 38 digits), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error``: how far the covariance of the whitened distinct vectors is from
    the identity at most. Components without variance, beyond rounding, are left out, so vectors that are all equal give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), steps).alias("x")).where("x IS NOT NULL")
    fit = saved(rows.select("x").distinct(), "distinct_vectors")
    n, sums, sizes, spread = scatter(fit)
    width = len(sums)
    covariance = np.array([[c / (n * n) for c in row] for row in spread.tolist()], float).reshape(width, width)
    variance, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variance, kind="stable")[:components].tolist() if variance[i] > width * np.finfo(float).eps * variance[-1]]
    variance, axes, count = variance[order], axes[:, order], len(order)
    explained = variance / np.trace(covariance)
    mean, rest = np.array([s // n for s in sums], object), np.array([s % n / n for s in sums], float)
    squares = sum(s * s for s in sums.tolist())
    small = width * max([int(a) * max(int(a), abs(int(s))) for a, s in zip(sizes, sums, strict=True)], default=0) < 1 << 63
    number = np.int64 if small else object

    def project(x: np.ndarray) -> np.ndarray:
        return ((x.astype(number) - mean.astype(number)).astype(float) - rest) @ axes / np.sqrt(variance)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            own = project(_matrix(block, width))
            j, k = np.indices((count, count)).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(j), pa.array(k), pa.array((own.T @ own).ravel())], ["j", "k", "total"])

    def components_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch) if count else 0, PLANE_ROWS):
                part = batch.slice(begin, PLANE_ROWS)
                x = _matrix(part.column(1), width)
                exact = x.astype(number)
                own, along = (exact * exact).sum(axis=1).tolist(), (exact @ sums.astype(number)).tolist()
                far = [n * n * a - 2 * n * b + squares for a, b in zip(own, along, strict=True)]
                far = pa.array([Decimal(f) if f < 10**38 else None for f in far], pa.decimal128(38, 0))
                row = np.repeat(np.arange(len(x)), count)
                parts = [
                    part.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    far.take(pa.array(row)),
                    pa.array(project(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ]
                yield pa.RecordBatch.from_arrays(parts, ["id", "component", "n", "deviation", "whitened", "explained"])

    products = fit.mapInArrow(errors, "j long, k long, total double").groupBy("j", "k").agg(F.sum("total").alias("total")).collect()
    error = max((abs(r.total / n - (r.j == r.k)) for r in products), default=0.0)
    schema = PROJECTED.format(vectors.schema[id_col].dataType.simpleString())
    return rows.mapInArrow(components_of, schema).withColumn("identity_error", F.lit(float(error))).withColumnRenamed("id", id_col)
