"""Rebatch a partition's Arrow data to keep related rows in the same batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from zenithal.session import register_module_by_value

register_module_by_value(__name__)


def align_batches_to_runs(
    batches: Iterator[pa.RecordBatch],
    find_run_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the input so that no run of consecutive related rows is split across batches.

    `find_run_starts` returns the indices in a batch where a run is guaranteed to start. The last
    run in a batch is buffered because it may continue in the next batch.
    """
    buffer = []
    for batch in batches:
        run_starts = find_run_starts(batch)
        if len(run_starts) and (buffer or run_starts[-1] > 0):
            yield pa.concat_batches([*buffer, batch[: run_starts[-1]]])
            buffer, batch = [], batch[run_starts[-1] :]
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a boolean mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
