"""Text columns of Arrow batches as NumPy byte arrays.

Operators that work on bytes read Arrow's own buffers, so no Python string is
made for a document. Work arrays are several times as large as the text, so
batches are cut into runs of documents of bounded size first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once; a longer document is worked on alone.
RUN_BYTES = 1 << 20


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind().itemsize).astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return text[at[0]:at[-1]], at - at[0]


def runs(offsets: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose text takes about ``limit`` bytes, in order; together all rows."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def spaces(text: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space (blank, tab, line ends, vertical tab, form feed)."""
    return (text == 32) | ((text >= 9) & (text <= 13))
