"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_BATCH_ROWS = 100_000
_MAX_BATCH_BYTES = 2 << 20


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no contiguous group is split across batches.

    `find_group_starts` returns the index of each group's first row in a batch. Each batch is
    yielded with its group offsets: the start of every group and the end of the last. Buffering is
    limited by row count and byte size, unless a single group needs more.
    """
    buffer, num_rows, num_bytes = [], 0, 0
    row_limit = _MAX_BATCH_ROWS
    byte_limit = _MAX_BATCH_BYTES
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows < row_limit and num_bytes < byte_limit:
            continue
        combined = pa.concat_batches(buffer)
        offsets = find_group_starts(combined)
        if offsets[-1]:
            yield combined.slice(0, offsets[-1]), offsets
        remainder = combined.slice(offsets[-1])
        buffer = [remainder]
        num_rows = remainder.num_rows
        num_bytes = remainder.nbytes
        row_limit = max(_MAX_BATCH_ROWS, 2 * num_rows)
        byte_limit = max(_MAX_BATCH_BYTES, 2 * num_bytes)
    if num_rows:
        combined = pa.concat_batches(buffer)
        yield combined, np.append(find_group_starts(combined), num_rows)
    # Python workers are reused across tasks and would otherwise hold their peak memory while idle.
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list array and its zero-based list offsets."""
    offsets = lists.offsets.to_numpy() if len(lists) else np.zeros(1, np.int32)
    return lists.flatten(), offsets - offsets[0]
