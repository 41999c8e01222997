"""Numeric expressions that handle NaN, infinities, negative values and the full 64-bit range."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Uses a range check to allow Parquet predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def finite(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor without casting to double."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def round_down(value: Column, step: int | float) -> Column:
    """Round the value down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def pack_flags(conditions: Sequence[Column]) -> Column:
    """Build a bitmask with bit `i` set when condition `i` is true. A null condition leaves its bit unset."""
    bits = [
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def interleave_bits(values: Sequence[Column], bit_width: int) -> Column:
    """Interleave `bit_width`-bit integers into a bigint; the first value supplies the highest bit of each group."""
    stride = len(values)
    if stride * bit_width > 63:
        raise ValueError(
            f"{stride} numbers of {bit_width} bits do not fit into a bigint"
        )
    spread_bits = (
        sum((n >> bit & 1) << bit * stride for bit in range(bit_width))
        for n in range(1 << bit_width)
    )
    lookup_table = F.expr(
        "array({})".format(", ".join(f"{bits}L" for bits in spread_bits))
    )
    shifted = [
        F.shiftleft(lookup_table[value], stride - 1 - i)
        for i, value in enumerate(values)
    ]
    return reduce(operator.add, shifted)


def dot_product(left: Column, right: Column, size: int) -> Column:
    """Return the double-precision dot product of two arrays of length `size`, unrolled for code generation."""
    return reduce(
        operator.add, [left[i].cast("double") * right[i] for i in range(size)]
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return squared_norm(F.zip_with(left, right, lambda a, b: a - b))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)


def line_amount(quantity: Column, discount: Column, price: Column) -> Column:
    """Return the net amount of an order line, where `discount` is a fraction from 0 to 1."""
    return quantity * (1 - discount.cast("double")) * price
