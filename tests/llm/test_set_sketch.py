import numpy as np
import pytest

from tablework.llm.set_sketch import SetSketch

ELEMENTS = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)


def test_merged_registers_equal_union_registers():
    sketch = SetSketch()
    *parts, union = sketch.registers(
        [ELEMENTS[:700], ELEMENTS[400:2000], ELEMENTS[:0], ELEMENTS[:2000]]
    )
    assert (sketch.merged(np.array(parts)) == union).all()


@pytest.mark.parametrize("size", [1, 30, 300_000])
def test_cardinality_estimate_is_within_tolerance(size):
    sketch = SetSketch(n_registers=1024)
    assert sketch.size(sketch.registers([ELEMENTS[:size]])[0]) == pytest.approx(
        size, rel=0.12
    )


@pytest.mark.parametrize("base", [1.001, 2.0])
@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1000), (100, 1050), (500, 3000), (200, 900), (1000, 2000)]
)
def test_jaccard_estimate_is_within_tolerance(base, start, stop):
    sketch = SetSketch(n_registers=2048, base=base)
    first, second = sketch.registers([ELEMENTS[:1000], ELEMENTS[start:stop]])
    estimate = sketch.jaccard(
        (first > second).sum(), (first < second).sum(), 1000, stop - start
    )
    assert estimate == pytest.approx(
        (min(stop, 1000) - start) / max(stop, 1000), abs=0.03
    )


def test_register_matches_are_independent():
    sets = ELEMENTS[:200_000].reshape(2000, 100)
    match_counts = (
        SetSketch().registers(sets[:, :90]) == SetSketch().registers(sets[:, 10:])
    ).sum(axis=1)
    assert (match_counts.mean(), match_counts.var()) == (
        pytest.approx(192, rel=0.01),
        pytest.approx(240 * 0.16, rel=0.15),
    )


def test_lower_thresholds_use_narrower_lsh_bands():
    assert [
        SetSketch().band_width(similarity, 1e-7) for similarity in (1, 0.85, 0.8, 0.5)
    ] == [240, 6, 5, 2]
