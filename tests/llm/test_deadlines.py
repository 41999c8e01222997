import heapq
import random

from pyspark.sql import functions as F

from tablework.llm.deadlines import earliest_deadline_first


def reference_schedule(jobs: list[tuple]) -> dict[tuple, int]:
    """Map each (release, deadline, *tiebreakers) job to its earliest-deadline-first slot."""
    pending = sorted(jobs, reverse=True)
    ready = []
    slots = {}
    now = 0
    while pending or ready:
        now = now if ready else max(now, pending[-1][0])
        while pending and pending[-1][0] <= now:
            heapq.heappush(ready, (pending[-1][1:], pending.pop()))
        slots[heapq.heappop(ready)[1]] = now
        now += 1
    return slots


def test_bursts_and_gaps_across_many_chunks_match_sequential_schedule(frame):
    rng = random.Random(0)
    releases = [
        rng.choice([3, 700, 2**40, rng.randrange(1500), rng.randrange(900)])
        for _ in range(1200)
    ]
    jobs = [
        (release, release + rng.randrange(1, 400), n)
        for n, release in enumerate(releases)
    ]
    scheduled_df = earliest_deadline_first(
        frame("release long, deadline long, n long", jobs), [F.col("n")], piece_rows=50
    )
    assert sorted((row[:3], row.slot) for row in scheduled_df.collect()) == sorted(
        reference_schedule(jobs).items()
    )
