"""Simulate a streaming query crash by modifying its checkpoint."""

from pathlib import Path

from tablework.streaming.control import StreamRun


def delete_last_checkpoint_commit(run: StreamRun) -> None:
    """Simulate a crash between writing the last batch and committing it, so the batch is replayed on restart."""
    commits_dir = Path(run.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
