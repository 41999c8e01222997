from bisect import bisect_left, bisect_right
from random import Random

import numpy as np
import pytest

from tablework.operators.distributions import (
    compute_box_plot,
    estimate_box_plot,
    compute_histogram,
    compute_quantile_grid,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import INF, NAN

_random = Random(1)
GROUPS = {
    "one": [4.0],
    "two": [-1.0, 3.0],
    "constant": [2.5] * 9,
    "crowded": [7.0] * 2000 + [_random.gauss(7, 3) for _ in range(3000)],
    None: [float(_random.randrange(5)) for _ in range(101)],
}


@pytest.fixture
def values(frame):
    rows = [
        (name, value)
        for name, group in {**GROUPS, "none": []}.items()
        for value in [*group, NAN, INF, None]
    ]
    return frame("name string, value double", rows)


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("steps", [1, 7, 100])
def test_quantiles_match_numpy(values, steps):
    expected = [
        (name, len(group), step, float(np.quantile(group, step / steps)))
        for name, group in GROUPS.items()
        for step in range(steps + 1)
    ]
    assert_same_rows(compute_quantile_grid(values, ["name"], "value", steps), expected)


def test_box_plot_without_grouping_keys(frame):
    df = frame("n int", [[1], [2], [3], [10]])
    assert_same_rows(compute_box_plot(df, [], "n"), [(4, 1.0, 1.75, 2.5, 4.75, 10.0)])
    assert compute_box_plot(df.limit(0), [], "n").isEmpty()


def test_approximate_quartiles_are_within_rank_error(values):
    box_plots = estimate_box_plot(values, ["name"], "value", accuracy=100).collect()
    assert {row.name for row in box_plots} == set(GROUPS)
    for row in box_plots:
        sorted_values = sorted(GROUPS[row.name])
        n = len(sorted_values)
        assert (row.n_values, row.minimum, row.maximum) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert estimate in sorted_values
            assert (
                bisect_left(sorted_values, estimate) - n / 100
                <= quantile * n
                <= bisect_right(sorted_values, estimate) + n / 100
            )


def test_histogram_bins_include_lower_bound(frame):
    int_df = frame("n int", [[-1], [0], [14], [15], [None], [-(2**31)]])
    assert_same_rows(
        compute_histogram(int_df, [], "n", 15),
        [(-15, 1), (0, 2), (15, 1), (-(2**31) // 15 * 15, 1)],
    )
    double_df = frame("x double", [[-0.1], [0.5], [0.75], [NAN], [INF]])
    assert_same_rows(compute_histogram(double_df, [], "x", 0.5), [(-0.5, 1), (0.5, 2)])
