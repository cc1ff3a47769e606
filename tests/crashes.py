"""Helpers for simulating streaming job crashes."""

from __future__ import annotations

from pathlib import Path

from tallylake.streaming.job import StreamJob


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(job.location, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (
        str(last_batch_id),
        f".{last_batch_id}.crc",
        f"{last_batch_id}.crc",
    ):
        (commits_dir / filename).unlink(missing_ok=True)
