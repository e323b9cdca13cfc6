"""Vectorised text primitives for code that runs inside Arrow batches.

Texts are handled as the raw UTF-8 bytes of the Arrow column. A word is a
maximal run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return; all separators are ASCII, so words never split a
character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16  # small, so that the arrays of numbers made from them stay in the processor's cache

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_PRIME = (1 << 31) - 1
_POINTS = (1_732_584_193, 271_733_878)  # where the two polynomials of a fingerprint are evaluated
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_PUNCTUATION = np.ones(256, bool)  # all bytes but ASCII letters and digits and those of other characters
IS_PUNCTUATION[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, bytes, offsets): text ``i`` of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. Nulls are empty texts.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values.astype(_U64)
    values ^= values >> _U64(30)
    values *= _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    values ^= values >> _U64(31)
    return values


_BYTE_CODES = mixed(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
_powers = [[np.ones(1, _U64), np.ones(1, _U64)] for _ in _POINTS]


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime; numpy divides by a constant much faster than it takes remainders."""
    rest = values // _U64(_PRIME)
    rest *= _U64(_PRIME)
    return np.subtract(values, rest, out=rest)


def _power_tables(length: int) -> list[list[np.ndarray]]:
    """For each polynomial the powers of its point and those of the point's inverse."""
    while len(_powers[0][0]) < length:
        for tables, point in zip(_powers, _POINTS, strict=True):
            for i, base in enumerate((point, pow(point, -1, _PRIME))):
                step = _U64(pow(base, len(tables[i]), _PRIME))
                tables[i] = np.concatenate([tables[i], _reduced(tables[i] * step)])
    return _powers


class SpanHash:
    """Fingerprints of any span of a symbol sequence in constant time.

    A fingerprint joins two polynomials over the symbols modulo a prime. (Modulo a
    power of two they would be faster, but some long sequences of two symbols would
    always have equal ones.)
    """

    def __init__(self, symbols: np.ndarray):
        codes = _BYTE_CODES if symbols.dtype == np.uint8 else symbols
        halves = [_reduced(codes & _U64(0xFFFFFFFF)), _reduced(codes >> _U64(32))]
        if symbols.dtype == np.uint8:
            halves = [half[symbols] for half in halves]
        self._sums, self._down = [], []
        for half, (up, down) in zip(halves, _power_tables(len(symbols) + 1), strict=True):
            half *= up[: len(symbols)]
            sums = np.zeros(len(symbols) + 1, _U64)
            np.cumsum(_reduced(half), out=sums[1:])
            self._sums.append(sums)
            self._down.append(down)

    def _joined(self, differences: list[np.ndarray], start: np.ndarray | slice, length: np.ndarray | int) -> np.ndarray:
        one, two = (_reduced(_reduced(part) * down[start]) for part, down in zip(differences, self._down, strict=True))
        return mixed((one << _U64(32) | two) + np.asarray(length).astype(_U64) * _U64(_BASE))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._joined([sums[end] - sums[start] for sums in self._sums], start, end - start)

    def windows(self, width: int) -> np.ndarray:
        """Fingerprint of the window of ``width`` symbols at every start."""
        count = len(self._sums[0]) - width
        if count <= 0:
            return np.zeros(0, _U64)
        return self._joined([sums[width:] - sums[:-width] for sums in self._sums], slice(count), width)


def words(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends and, per text, the index of its first word.

    ``between`` tells for every byte value whether it separates words.
    """
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~between[raw]
    step = np.diff(inside)
    begins = step[:-1] == 1
    stops = step[1:] == -1
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(raw))]
    joined = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]  # words that touch across two texts
    begins[joined] = True
    stops[joined - 1] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def hashed_ngrams(raw: np.ndarray, offsets: np.ndarray, order: int, dims: int) -> np.ndarray:
    """Count the byte n-grams of each text in ``dims`` hashed cells: a (texts, dims) matrix."""
    texts = len(offsets) - 1
    if len(raw) < order:
        return np.zeros((texts, dims), np.float32)
    codes = np.zeros(len(raw) - order + 1, np.uint32)
    for step in range(order):
        codes *= np.uint32(0x01000193)
        codes += raw[step : len(codes) + step]
    codes *= np.uint32(0x9E3779B1)
    codes >>= np.uint32(32 - int(dims).bit_length() + 1)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    cells = owner[: len(codes)] * dims + codes
    inside = owner[: len(codes)] == owner[order - 1 :]
    return np.bincount(cells[inside], minlength=texts * dims).reshape(texts, dims).astype(np.float32)
