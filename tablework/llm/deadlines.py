"""Distributed earliest-deadline-first (EDF) scheduling of unit-length jobs, without iterating over time slots.

The set of slots occupied by the highest-priority jobs is independent of their order and of all other jobs: it is
the slots where their queue is non-empty, which a running sum identifies. Jobs are therefore ranked by priority, and
the slots of each rank range are recursively split among its subranges until each holds one job and one slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablework.operators.ordering import with_running_total
from tablework.workspace import materialize

_BRANCHING_FACTOR = 16


def earliest_deadline_first(
    jobs: DataFrame, tie_breakers: Sequence[Column], piece_rows: int = 4096
) -> DataFrame:
    """Add a `slot` column, assigning each slot to the job with the earliest `deadline` among those queued since `release`.

    `tie_breakers` must uniquely order jobs with the same deadline. A slot stays idle if the queue is empty. Work is
    partitioned into chunks of about `piece_rows` rows, which does not affect the result.
    """
    ranked_jobs = materialize(
        _with_row_index(jobs, [F.col("deadline"), *tie_breakers], "rank"), "jobs"
    )
    n_jobs, range_size = ranked_jobs.count(), 1
    while range_size < n_jobs:
        range_size *= _BRANCHING_FACTOR

    # A slot's `rank` is the start of the range of `range_size` ranks it is currently assigned to.
    releases = ranked_jobs.select(
        F.col("release").alias("time"), F.lit(False).alias("is_slot"), "rank"
    )
    events = releases.union(
        _find_occupied_slots(ranked_jobs, piece_rows).select(
            "slot", F.lit(True), F.lit(0)
        )
    )
    if range_size > piece_rows:
        indexed_events = _with_row_index(
            events, [F.col(name) for name in events.columns], "piece"
        )
        events = indexed_events.withColumn("piece", F.expr(f"piece DIV {piece_rows}"))
    while range_size > piece_rows:
        events = _split_rank_ranges(
            materialize(events, "events"), range_size, n_jobs, across_pieces=True
        )
        range_size //= _BRANCHING_FACTOR
    events = events.withColumn("piece", F.expr(f"rank DIV {range_size}"))
    while range_size > 1:
        events = _split_rank_ranges(events, range_size, n_jobs, across_pieces=False)
        range_size //= _BRANCHING_FACTOR
    slots = events.filter("is_slot").select("rank", F.col("time").alias("slot"))
    return ranked_jobs.join(slots.hint("merge"), "rank").drop("rank")


def _with_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    return with_running_total(df, order_by, F.lit(1)).select(
        *df.columns, F.col("preceding").alias(index_col)
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _find_occupied_slots(ranked_jobs: DataFrame, piece_rows: int) -> DataFrame:
    """Return every occupied `slot`, computed by scheduling the jobs in release (FIFO) order."""
    fifo_jobs = _with_row_index(
        ranked_jobs.select("release", "rank"), [F.col("release"), F.col("rank")], "turn"
    )
    fifo_jobs = fifo_jobs.selectExpr(
        "turn", f"turn DIV {piece_rows} AS piece", "release - turn AS idle"
    )
    chunk_idle = fifo_jobs.groupBy("piece").agg(F.max("idle").alias("idle"))
    prior_idle = chunk_idle.select(
        "piece",
        F.max("idle")
        .over(_cumulative_window(Window.orderBy("piece"), -1))
        .alias("earlier"),
    )
    idle_slots = F.greatest(
        "earlier",
        F.max("idle").over(
            _cumulative_window(Window.partitionBy("piece").orderBy("turn"), 0)
        ),
    )
    return fifo_jobs.join(prior_idle, "piece").select(
        (F.col("turn") + idle_slots).alias("slot")
    )


def _split_rank_ranges(
    events: DataFrame, range_size: int, n_jobs: int, across_pieces: bool
) -> DataFrame:
    """Reassign each slot from its range of `range_size` ranks to the subrange containing its job.

    For each subrange boundary, a running balance adds one per release ranked below it and subtracts one per slot.
    If a slot takes the balance to a new minimum, none of those jobs is queued, so the slot moves past the boundary.
    """
    subrange_size = range_size // _BRANCHING_FACTOR
    output_cols = events.columns
    boundaries = range(subrange_size, min(range_size, n_jobs), subrange_size)
    window = Window.partitionBy("piece", "run").orderBy("time", "is_slot", "rank")
    deltas = {
        boundary: F.expr(f"IF(is_slot, -1, int(rank % {range_size} < {boundary}))")
        for boundary in boundaries
    }
    events = events.withColumn("run", F.expr(f"rank DIV {range_size}"))
    events = events.withColumns(
        {
            f"balance{boundary}": F.sum(deltas[boundary]).over(
                _cumulative_window(window, 0)
            )
            for boundary in boundaries
        }
    )
    if across_pieces:
        events = events.join(_compute_queue_lengths(events, deltas), ["piece", "run"])

    def crosses_boundary(boundary: int) -> Column:
        balance = F.col(f"balance{boundary}")
        queue_length = F.col(f"waiting{boundary}") if across_pieces else F.lit(0)
        return (
            balance
            < F.least(
                -queue_length, F.min(balance).over(_cumulative_window(window, -1))
            )
        ).cast("long")

    return events.withColumn(
        "rank", F.col("rank") + subrange_size * sum(map(crosses_boundary, boundaries))
    ).select(output_cols)


def _compute_queue_lengths(events: DataFrame, deltas: dict[int, Column]) -> DataFrame:
    """Count the queued jobs below each boundary of a rank range (`run`) at the start of each chunk (`piece`)."""
    totals = [
        F.sum(delta).alias(f"total{boundary}") for boundary, delta in deltas.items()
    ]
    min_balances = [
        F.min(f"balance{boundary}").alias(f"low{boundary}") for boundary in deltas
    ]
    prior_window = _cumulative_window(Window.partitionBy("run").orderBy("piece"), -1)
    start_balances = {
        f"start{boundary}": F.coalesce(
            F.sum(f"total{boundary}").over(prior_window), F.lit(0)
        )
        for boundary in deltas
    }

    def compute_queue_length(boundary: int) -> Column:
        start = F.col(f"start{boundary}")
        return (
            start
            - F.least(
                F.lit(0), F.min(start + F.col(f"low{boundary}")).over(prior_window)
            )
        ).alias(f"waiting{boundary}")

    chunk_stats = (
        events.groupBy("piece", "run")
        .agg(*totals, *min_balances)
        .withColumns(start_balances)
    )
    return chunk_stats.select("piece", "run", *map(compute_queue_length, deltas))
