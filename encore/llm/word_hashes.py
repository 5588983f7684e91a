"""Hashes of the words of many texts at once, taken from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([32, *range(9, 14)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
CHUNK_BYTES = 250_000


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BASE = 0x2545F4914F6CDD1D
LETTER = scramble(np.arange(1, 257, dtype=np.uint64))
LETTER[65:91] = LETTER[97:123]  # A-Z count as a-z
PLACE = scramble(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, as far as they have been needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b & (2**64 - 1), np.uint64)]))
                for b in (BASE, pow(BASE, -1, 2**64))
            )
        return cls.up, cls.down


def chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of about CHUNK_BYTES of a string column: first row, bytes, and where each text starts and the last ends."""
    column = column.cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES)))
        to = min(to, len(column))
        yield row, data[ends[row] : ends[to]], ends[row : to + 1] - ends[row]
        row = to


def words(data: np.ndarray, bounds: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word (and at last their number)."""
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    letter = np.concatenate([~apart[data], [False]])
    fresh = np.concatenate([[True], ~letter[:-1]])  # what stands before is no letter, or another text
    fresh[bounds] = True
    start = np.flatnonzero(letter & fresh)
    end = np.flatnonzero(letter[:-1] & fresh[1:] | letter[:-1] & ~letter[1:]) + 1
    up, down = _Powers.get(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTER[data] * up[: len(data)])])
    return scramble((total[end] - total[start]) * down[start]), np.searchsorted(start, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of so many words.

    A text with fewer words has one, for all of them; one without words has none.
    """
    n = max(0, len(hashes) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs += hashes[k : k + n] * PLACE[k]
    runs = scramble(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = (hashes[a:b] * PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(scramble(np.array([whole])))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
