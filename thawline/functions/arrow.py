"""Conversions between Arrow vector columns and NumPy matrices, and record batch utilities."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """View a column of vectors as a read-only matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dims)


def to_ordered_matrix(
    vectors: pa.ChunkedArray, dims: int, order: np.ndarray
) -> np.ndarray:
    """Build a matrix of all vectors in the given `order`, avoiding the extra copies of sorting in Arrow."""
    matrix = np.empty((len(vectors), dims))
    target_rows = np.argsort(order)
    start = 0
    for chunk in vectors.chunks:
        matrix[target_rows[start : start + len(chunk)]] = to_matrix(chunk, dims)
        start += len(chunk)
    return matrix


def to_padded_matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding vectors shorter than `dims`."""
    matrix = np.zeros((len(vectors), dims))
    matrix[np.arange(dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_vectors(matrix: np.ndarray, dtype: type = np.float64) -> pa.Array:
    """Convert the rows of a matrix to an array column, of doubles by default."""
    n_rows, dims = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dims
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype=dtype).ravel()
    )


def pack_vectors(values: np.ndarray) -> pa.Array:
    """Pack each row of an array into one binary value, for vectors that Spark transfers but never inspects."""
    return to_binary_array(values, np.arange(len(values) + 1) * values[:1].nbytes)


def unpack_vectors(
    packed: pa.Array, dtype: type | np.dtype, shape: tuple[int, ...]
) -> np.ndarray:
    """View the output of `pack_vectors` as a read-only array whose rows have the given `shape`."""
    return get_string_buffers(packed)[0].view(dtype).reshape(len(packed), *shape)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ravel(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of a string or binary column and the n + 1 offsets that delimit its values."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = strings.buffers()
    is_large = pa.types.is_large_binary(strings.type) or pa.types.is_large_string(
        strings.type
    )
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))


def distinct_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that all but the last have at least `min_rows` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
