"""Small helpers for the Arrow batches inside a task."""

import ctypes
import platform
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPARSE_CELLS_SCHEMA = "cell bigint, value double"


def iter_rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named values of each row, converted only when they are reached."""
    for batch in batches:
        for values in zip(*(batch.column(name) for name in names), strict=True):
            yield tuple(value.as_py() for value in values)


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per ``bucket`` with its values as lists, which shuffle at a fraction of the cost of single rows."""
    order = np.argsort(buckets, kind="stable")
    used, starts = np.unique(buckets[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": used.astype(np.int32), **lists})


def unpack_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The values of some packed columns, end to end."""
    return [
        table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]


def to_sparse_cells(array: np.ndarray) -> pa.RecordBatch:
    """The values of an array that are not zero, as rows of type ``CELLS``."""
    cells = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": cells, "value": array.ravel()[cells].astype(np.float64)}
    )
