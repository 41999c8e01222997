from datetime import datetime

from tablework.streaming.control import await_termination
from tablework.streaming.queues import (
    ENVELOPE_SCHEMA,
    append_to_capture,
    decode_messages,
    read_capture,
    stream_capture,
)
from tablework.streaming.replay import deliver_in_order
from tablework.streaming.sinks import append_to_files, read_output_files
from tablework.streaming.sources import stream_files
from tests.comparing import assert_same_rows

# The second message body is intentionally malformed.
MESSAGES = [
    (1, "orders", datetime(2023, 12, 31, 23, 59), b'{"n": 1}'),
    (2, "orders", datetime(2024, 1, 1), b"\xff{"),
    (3, "orders", datetime(2024, 1, 1), None),
]


def test_capture_partitions_by_day_and_preserves_envelope_schema(
    spark, frame, tmp_path
):
    messages_df = frame(
        f"{ENVELOPE_SCHEMA}, offset string", [(*message, "0") for message in MESSAGES]
    )
    append_to_capture(messages_df, str(tmp_path))
    partitions = {
        path.parent.relative_to(tmp_path).as_posix()
        for path in tmp_path.rglob("*.avro")
    }
    assert partitions == {"year=2023/month=12/day=31", "year=2024/month=1/day=1"}
    assert_same_rows(read_capture(spark, str(tmp_path)), messages_df)
    assert stream_capture(spark, str(tmp_path)).dtypes == messages_df.dtypes


def test_stream_can_start_on_empty_capture_directory(spark, frame, tmp_path, run):
    capture_dir = tmp_path / "capture"
    capture_dir.mkdir()
    for messages in (MESSAGES[:1], MESSAGES[1:], []):
        await_termination(
            append_to_files(
                decode_messages(stream_capture(spark, str(capture_dir)), "n int"), run
            )
        )
        append_to_capture(frame(ENVELOPE_SCHEMA, messages), str(capture_dir))
    assert_same_rows(read_output_files(spark, run), [(1, 1), (2, None), (3, None)])


def test_replay_preserves_delivery_order(spark, frame, tmp_path, run):
    deliver_in_order(
        frame("file_no int", [[10], [2], [-1], [1]]), f"{tmp_path}/inbox", "file_no"
    )
    stream = stream_files(
        spark, f"{tmp_path}/inbox", "parquet", "file_no int", files_per_batch=1
    )
    seen = []
    await_termination(
        run.writer(stream, "append")
        .foreachBatch(lambda batch_df, _: seen.append(batch_df.first().file_no))
        .start()
    )
    assert seen == [-1, 1, 2, 10]
