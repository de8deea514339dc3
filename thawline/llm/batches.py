"""Utilities for splitting a task's stream of Arrow batches into chunks of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from thawline.functions.arrow import (
    run_starts,
    get_string_buffers,
    align_batches_to_groups,
)


def iter_values(column: pa.Array, chunk_size: int = 256) -> Iterator:
    """Yield a column's values as Python objects, converting one chunk at a time."""
    for start in range(0, len(column), chunk_size):
        yield from column.slice(start, chunk_size).to_pylist()


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows delimited by ascending `offsets` into slices that span at most `max_size` or hold a single row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` in a string or binary column. An oversized row gets its own batch."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_bounded_slices(get_string_buffers(batch[column])[1], max_bytes)
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer `key` column."""
    for batch in align_batches_to_groups(batches, key):
        for start, end in pairwise(
            [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        ):
            yield batch.slice(start, end - start)
