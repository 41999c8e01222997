from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tablework.llm.mixing import MixtureConfig, mix_documents, with_schedule
from tablework.llm.queries import source_mixture
from tablework.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, read_stored_rows
from tests.llm.test_deadlines import reference_schedule

WEIGHTS = {"web": 0.5, "books": 0.3, "code": 0.15, None: 0.05}


@pytest.fixture
def sourced(frame):
    def make_docs(sizes):
        sources = [source for source, size in sizes.items() for _ in range(size)]
        return frame(
            "doc_id long, text string, source string",
            [(n, "x", s) for n, s in enumerate(sources)],
        )

    return make_docs


def assert_quota_deviation_below_one(sequence: list, weights: dict) -> None:
    """Assert that each source's count differs from its weighted quota by less than one after every step."""
    counts = Counter()
    total = sum(Fraction(str(weight)) for weight in weights.values())
    for step, source in enumerate(sequence, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] - step * Fraction(str(weight)) / total) < 1
            for name, weight in weights.items()
        )


@pytest.mark.parametrize(
    "shares", [[1], [3, 2, 2], [50, *[1] * 13], [17, 11, 7, 5, 3, 1]]
)
def test_sources_stay_within_one_slot_of_quota_over_a_period(sourced, shares):
    weights = {str(n): share for n, share in enumerate(shares)}
    rows = with_schedule(
        sourced(weights), MixtureConfig(weights, block_size=1)
    ).collect()
    slots, sources = zip(*sorted((row.slot, int(row.source)) for row in rows))
    assert slots == tuple(range(sum(shares)))
    assert_quota_deviation_below_one(sources, dict(enumerate(shares)))


def test_mixture_follows_weights_until_a_source_is_exhausted(sourced):
    docs = sourced({"web": 900, "books": 90, "code": 100, None: 40, "unwanted": 5})
    config = MixtureConfig({**WEIGHTS, "absent": 9}, block_size=1, shortfall=0)
    sequence = [row.source for row in mix_documents(docs, config).collect()]
    assert_quota_deviation_below_one(sequence, WEIGHTS)
    assert sequence.count("books") == 90 and 300 <= len(sequence) <= 303


def test_exhausting_a_tiny_source_does_not_end_the_mixture(sourced):
    docs = sourced({"a": 900, "b": 100, "c": 1})
    counts = Counter(
        row.source for row in mix_documents(docs, MixtureConfig(block_size=1)).collect()
    )
    assert counts == {"a": pytest.approx(300, abs=3), "b": 100, "c": 1}


def test_small_sources_are_weighted_individually_and_keep_all_rows(sourced):
    docs = sourced({"large": 100, None: 25, **{f"small{n}": 1 for n in range(15)}})
    rows = with_schedule(docs, MixtureConfig(block_size=1, shortfall=1)).collect()
    assert len({row.slot for row in rows if row.selected}) == 140
    assert {((row.source or "")[:5], row.weight * 30) for row in rows} == {
        ("large", 10),
        ("", 5),
        ("small", 1),
    }


def test_many_unequal_sources_meet_targets_and_count_towards_cutoff(
    sourced, cluster_like
):
    weights = {f"site{n}": 1 + n % 5 for n in range(600)}
    docs = sourced({source: weight**2 for source, weight in weights.items()})
    total = sum(weights.values())
    rows = with_schedule(docs, MixtureConfig(block_size=1)).collect()
    assert all(row.weight == pytest.approx(weights[row.source] / total) for row in rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)

    blocks = [
        (source, weight, j)
        for source, weight in weights.items()
        for j in range(weight**2 + 1)
    ]
    jobs = [
        (j * total // weight, -(-(j + 1) * total // weight), -weight, source, j)
        for source, weight, j in blocks
    ]
    slots = {job[3:]: slot for job, slot in reference_schedule(jobs).items()}
    assert len(rows) == len(slots) - len(weights) and all(
        row.slot == slots[row.source, row.block] for row in rows
    )
    exhaustion_slots, exhausted_weights = zip(
        *sorted(
            (slots[source, weight**2], weight) for source, weight in weights.items()
        )
    )
    cutoff = next(
        slot
        for slot, shortfall in zip(exhaustion_slots, accumulate(exhausted_weights))
        if shortfall > total / 4
    )
    assert all(
        (row.on_target, row.selected)
        == (row.slot < exhaustion_slots[0], row.slot < cutoff)
        for row in rows
    )


def test_sources_do_not_drift_from_uneven_or_tiny_targets(sourced):
    weights = {"web": 0.70013, "books": 0.29982, "rare": 0.00005}
    docs = sourced({"web": 28_100, "books": 12_100, "rare": 12})
    rows = (
        with_schedule(docs, MixtureConfig(weights, block_size=1))
        .where("on_target")
        .orderBy("slot")
        .collect()
    )
    assert_quota_deviation_below_one([row.source for row in rows], weights)
    assert len(rows) > 40_000 and [row.slot for row in rows] == list(range(len(rows)))
    assert {row.source: row.weight for row in rows} == pytest.approx(weights, rel=1e-12)


def test_schedule_is_independent_of_partitioning(spark, sourced):
    docs = sourced({"web": 400, "books": 150})
    config = MixtureConfig(block_size=7)
    expected = with_schedule(docs, config).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(with_schedule(docs.repartition(5), config), expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scheduled_df = with_schedule(
        odd_docs.withColumn("slot", F.lit("extra")), MixtureConfig({"web": 2, None: 1})
    )
    assert_same_rows(scheduled_df.select(odd_docs.columns), odd_docs)
    rows = scheduled_df.collect()
    assert all(
        (row.slot is None and not row.selected) == (row.source == "books")
        for row in rows
    )
    positions = [(row.slot, row.offset) for row in rows if row.slot is not None]
    assert len(set(positions)) == len(positions)
    assert mix_documents(odd_docs, MixtureConfig(shortfall=1)).count() == len(
        edge_case_documents()
    )
    assert mix_documents(no_docs).collect() == []


def test_query_schedules_all_text_within_deadlines_without_python_udfs(spark, data_dir):
    result_df = source_mixture(spark, data_dir)
    rows = sorted(result_df.collect(), key=lambda row: row.offset)
    sizes = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_stored_rows(data_dir)
    )
    for row in rows:
        assert (
            row.offset == sizes[row.source]
            and row.block == row.offset // MixtureConfig.block_size
        )
        assert (
            row.release <= row.slot < row.deadline
            and abs(row.block + 1 - (row.slot + 1) * row.weight) < 1
        )
        sizes[row.source] += row.n_chars
    total = sum(size**0.5 for size in sizes.values())
    assert all(
        row.weight == pytest.approx(sizes[row.source] ** 0.5 / total, abs=1e-12)
        for row in rows
    )
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
