"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Just under the upper limit of glibc's dynamic mmap threshold.
_HEAP_HINT_BYTES = 31 << 20


def enable_heap_reuse() -> None:
    """Let this process reuse heap memory for temporary arrays, avoiding page faults on each allocation.

    glibc returns free memory to the system once it exceeds twice the largest block freed so far.
    """
    np.empty(_HEAP_HINT_BYTES, np.uint8)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each value in a non-null string or binary array."""
    return np.diff(flatten_bytes(values)[1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
