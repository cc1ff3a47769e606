"""Tests for rebatching Arrow record batches within a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallylake.llm.batches import find_run_starts, rebatch_by_group


def test_rebatching_never_splits_groups():
    lengths = [1, 99_999, 3, 450_000, *[7] * 30_000, 1]
    table = pa.table({"run": np.repeat(np.arange(len(lengths)), lengths)})
    batches = list(
        rebatch_by_group(
            table.to_batches(10_000),
            lambda batch: find_run_starts(batch["run"].to_numpy()),
        )
    )
    assert len(batches) > 2
    assert [
        end - start for _, bounds in batches for start, end in pairwise(bounds)
    ] == lengths


def test_wide_rows_are_batched_by_byte_size():
    run_ids = np.repeat(np.arange(2_000), 10)
    table = pa.table({"run": run_ids, "text": ["x" * 1_000] * len(run_ids)})
    batches = list(
        rebatch_by_group(
            table.to_batches(499),
            lambda batch: find_run_starts(batch["run"].to_numpy()),
        )
    )
    assert max(batch.nbytes for batch, _ in batches) < 3 << 20
    assert [
        end - start for _, bounds in batches for start, end in pairwise(bounds)
    ] == [10] * 2_000
