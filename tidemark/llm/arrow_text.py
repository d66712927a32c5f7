"""Reading text columns of Arrow batches without making a Python object for every row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets (one more than there are rows).

    A null row counts as an empty one.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `most_bytes` together.

    A longer text is a run of its own; no text is ever cut.
    """
    _, bounds = utf8_rows(batch.column(column))
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        start = stop
