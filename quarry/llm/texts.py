"""Arrow string columns as NumPy byte arrays, and long texts in pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings end to end, and the n + 1 bounds of the strings.

    Null counts as the empty string.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to ``most`` at most, or of one row."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(at, to)
        at = to


def pieces(text: str | bytes, most: int) -> Iterator[str | bytes]:
    """Cut a long text at spaces into pieces of about ``most`` characters; no word is cut."""
    space, at = (" " if isinstance(text, str) else b" "), 0
    while len(text) - at > most:
        cut = text.find(space, at + most)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:] if at else text
