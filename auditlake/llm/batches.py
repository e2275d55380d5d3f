"""Utilities for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice non-null `texts` into chunks of about `limit` bytes without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each holds about `limit` bytes of `column`."""
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_slices(batch[column], limit))
        # Arrow's pool would otherwise retain freed memory, which NumPy and Python cannot reuse.
        pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the boundary offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert `lengths` to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of `width` numbers to the rows of a matrix. Null elements become NaN."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )
