"""Vectorised word and window hashes of whole texts, shared by the text operators.

A word is a maximal run of bytes other than space and the control characters 9 to 13.
Texts arrive as Arrow string columns and are hashed a quarter of a megabyte at a time, so memory does
not grow with the number of rows; a single text larger than that is its own block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 18


def spare_prefix(df: DataFrame) -> str:
    """Underscores with which no column of ``df`` begins, for the names of working columns."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_KEYS = np.random.Generator(np.random.PCG64(20240229)).integers(1, _MASK, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, at least ``size`` of each."""
    if len(_powers.get("up", ())) < size:
        n = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums S and scales R of bytes: (S[b] - S[a]) * R[a] depends only on ``data[a:b]``."""
    up, down = _power_table(len(data) + 1)
    totals = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * up[: len(data)], out=totals[1:])
    return totals, down


@dataclass
class Block:
    """Consecutive texts of one Arrow column and the words in them.

    ``first`` is the row of the first text. Words ``bounds[i]`` to ``bounds[i + 1]`` belong to
    text i; word j is ``data[starts[j]:ends[j]]`` and text i is ``data[edges[i]:edges[i + 1]]``.
    """

    first: int
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words at every word, and whether the window ends inside its text."""
        n = len(self.hashes)
        up, down = _power_table(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:n], out=total[1:])
        whole = np.zeros(n, bool)
        out = np.zeros(n, np.uint64)
        if n >= width:
            out[: n - width + 1] = mix((total[width:] - total[: n - width + 1]) * down[: n - width + 1])
            last = np.repeat(self.bounds[1:], np.diff(self.bounds))
            whole = np.arange(n) + width <= last
        return out, whole


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text.

    With ``lower`` the letters A to Z are hashed as a to z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    everything = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(column))
        data = everything[offsets[row] : offsets[stop]]
        edges = offsets[row : stop + 1] - offsets[row]
        yield _block(row, _LOWER[data] if lower else data, edges)
        row = stop


def _block(first: int, data: np.ndarray, edges: np.ndarray) -> Block:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    border = np.zeros(n + 1, bool)
    border[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    total, scale = byte_sums(data)
    hashes = mix((total[ends] - total[starts]) * scale[starts])
    return Block(first, data, edges, starts, ends, np.searchsorted(starts, edges), hashes)


def planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of all values, first bytes first: equal ones lie together and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T).tobytes()


def from_planes(planes: bytes, width: int, kind: type) -> np.ndarray:
    """Undo :func:`_planes`."""
    raw = np.frombuffer(planes, np.uint8).reshape(width, -1)
    out = np.zeros((raw.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = raw.T
    return out.reshape(-1).view(kind)
