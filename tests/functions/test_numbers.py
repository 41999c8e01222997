import pytest
from pyspark.sql import functions as F

from tablework.functions import numbers
from tablework.functions.hashing import row_hash, deterministic_uniform
from tests.odd_tables import INF, LONG_MAX, LONG_MIN, NAN


def test_finite_returns_null_for_nan_and_infinity(evaluate):
    assert evaluate(numbers.finite, "double", [1e308, NAN, INF, -INF, None]) == [
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_floor_division_rounds_down_without_precision_loss(evaluate):
    values = [0, 14, 15, -1, -15, -16, LONG_MAX, LONG_MIN]
    assert evaluate(lambda value: numbers.floor_div(value, 15), "bigint", values) == [
        value // 15 for value in values
    ]
    assert evaluate(
        lambda value: numbers.round_down(value, 15), "bigint", values[:6]
    ) == [0, 0, 15, -15, -15, -30]


def test_pack_flags_treats_null_as_false(evaluate):
    packed = evaluate(
        lambda value: numbers.pack_flags([value > 0, value > 5, value < 3]),
        "int",
        [1, 9, None],
    )
    assert packed == [0b101, 0b011, 0]


def test_interleave_bits_puts_first_input_in_higher_bits(evaluate):
    pairs = [[0b1111, 0], [0, 0b1111], [0b1001, 0b0011]]
    actual = evaluate(
        lambda pair: numbers.interleave_bits([pair[0], pair[1]], 4), "array<int>", pairs
    )
    assert actual == [0b10101010, 0b01010101, 0b10000111]
    with pytest.raises(ValueError, match="do not fit"):
        numbers.interleave_bits([F.lit(0)] * 8, 8)


def test_vector_arithmetic(evaluate):
    other = F.lit([4.0, -1.0])
    assert evaluate(
        lambda vector: numbers.dot_product(vector, other, 2),
        "array<float>",
        [[1, 3], None],
    ) == [1, None]
    assert evaluate(
        lambda vector: numbers.squared_distance(vector, other),
        "array<double>",
        [[1, 3]],
    ) == [25]


def test_row_hash_distinguishes_null_positions(evaluate):
    hashes = evaluate(
        lambda pair: row_hash([pair[0], pair[1]], seed=1),
        "array<int>",
        [[None, 1], [1, None]],
    )
    assert hashes[0] != hashes[1]


def test_deterministic_uniform_is_evenly_distributed(spark):
    bucket_counts = dict(
        spark.range(100_000)
        .groupBy(F.floor(deterministic_uniform(["id"], seed=1) * 10))
        .count()
        .collect()
    )
    assert bucket_counts == pytest.approx(dict.fromkeys(range(10), 10_000), rel=0.05)
