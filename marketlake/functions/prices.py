"""Exact decimal price arithmetic.

Limits must be computed in decimal: ``floor(6000 * 1.15 / 100) * 100`` is 6,900
in decimal but 6,800 in binary floating point. Every literal is therefore a
``Decimal`` and every result is cast back to a fixed type so that scales do not
shrink silently through chained operations.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(20, 4)
RATIO = DecimalType(15, 10)
FACTOR = DecimalType(22, 16)


def dec(value) -> Column:
    """A decimal literal; never a Python float."""
    return F.lit(Decimal(str(value)))


def round_to_tick(x: Column, tick: Column) -> Column:
    """Half-up rounding to a multiple of ``tick``."""
    return (F.round(x / tick, 0) * tick).cast(PRICE)


def floor_to_tick(x: Column, tick: Column) -> Column:
    return (F.floor(x / tick) * tick).cast(PRICE)


def ceil_to_tick(x: Column, tick: Column) -> Column:
    return (F.ceil(x / tick) * tick).cast(PRICE)


def floor_to_scale(x: Column, scale: int) -> Column:
    """Round down to ``scale`` decimal places."""
    return F.floor(x, scale).cast(PRICE)


def ceil_to_scale(x: Column, scale: int) -> Column:
    return F.ceil(x, scale).cast(PRICE)


def ratio_numerator(text: Column) -> Column:
    """The number before ``:`` in an exercise ratio such as ``4:1`` or ``3.6:1``."""
    return F.trim(F.substring_index(text, ":", 1)).try_cast("decimal(15,10)")


def exact_product(ratios: Column) -> Column:
    """Product of an array of decimals, rounded half up to 16 places once; 1 for an empty array.

    Spark's decimals end at 38 digits, which four ratios of ten places exceed. So the few
    ratios of a security are multiplied in Python, which keeps all digits.
    """

    @F.arrow_udf(FACTOR)
    def product(column: pa.Array) -> pa.Array:
        found = []
        with localcontext() as context:
            for values in column.to_pylist():
                context.prec = 40 * (len(values) + 1)
                total = Decimal(1)
                for value in values:
                    total *= value
                found.append(total.quantize(Decimal(1).scaleb(-FACTOR.scale), ROUND_HALF_UP))
        return pa.array(found, pa.decimal128(FACTOR.precision, FACTOR.scale))

    return product(ratios)
