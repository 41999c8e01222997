from datetime import datetime

from tablework.jobs.messages.audit import start_audit
from tablework.jobs.messages.posts import score_posts, stream_positive_posts
from tablework.streaming.control import await_termination
from tablework.streaming.queues import (
    ENVELOPE_SCHEMA,
    append_to_capture,
    stream_capture,
)
from tablework.streaming.sinks import append_to_files, read_output_files
from tablework.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.streaming.crashes import delete_last_checkpoint_commit


def posts(bodies: dict[int, bytes | None]) -> list[tuple]:
    return [
        (sequence_number, "posts", datetime(2024, 3, 1), body)
        for sequence_number, body in bodies.items()
    ]


def test_corrupt_messages_are_quarantined_exactly_once_with_raw_bytes(
    spark, frame, run, tmp_path
):
    # Synthetic message bodies, most of them intentionally invalid.
    for bodies in ({5: b"\xff{", 6: b"{}", 7: None}, {2: b'{"cut', 8: b"{}"}):
        append_to_capture(frame(ENVELOPE_SCHEMA, posts(bodies)), f"{tmp_path}/capture")
        await_termination(
            start_audit(stream_capture(spark, f"{tmp_path}/capture"), run)
        )
        delete_last_checkpoint_commit(run)
    quarantine_df = spark.table(f"{run.name}_quarantine").select(
        "sequence_number", "body", "status"
    )
    assert_same_rows(
        quarantine_df,
        [(2, b'{"cut', "corrupt"), (5, b"\xff{", "corrupt"), (7, None, "empty")],
    )
    assert_same_rows(
        spark.table(run.name).drop("hub"),
        [("corrupt", 2, 2), ("empty", 1, 7), ("readable", 2, 6)],
    )


def test_stream_emits_only_positive_posts(spark, frame, run, tmp_path):
    # Synthetic posts.
    bodies = {
        1: b'{"text":"so good"}',
        2: b'{"text":"good, bad"}',
        3: b'{"text":"awful"}',
        4: b"great",
    }
    scored_table = VersionedTable(spark, f"{tmp_path}/scored")
    scored_table.append(score_posts(frame(ENVELOPE_SCHEMA, posts(bodies))))
    await_termination(append_to_files(stream_positive_posts(scored_table), run))
    assert_same_rows(
        read_output_files(spark, run).select("sequence_number", "sentiment"),
        [(1, 0.75)],
    )
