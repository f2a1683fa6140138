"""Access to the UTF-8 bytes of Arrow text columns without decoding them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes looked at in one go; longer texts are read piece by piece.
PIECE_BYTES = 1 << 20


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array and ``len(column) + 1`` offsets into it.

    A null text has no bytes."""
    if not (pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)):
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def pieces(text: np.ndarray, overlap: int = 0, size: int = PIECE_BYTES) -> Iterator[np.ndarray]:
    """Consecutive pieces of one text; each starts ``overlap`` bytes before the last one's end."""
    start = 0
    while True:
        yield text[start : start + size + overlap]
        start += size
        if start + overlap >= len(text):
            return


def row_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each; one long text is a range by itself."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, min(stop, rows)
        start = min(stop, rows)
