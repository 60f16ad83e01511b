"""Words and word n-grams of whole texts as NumPy arrays, a slice of a batch at a time.

A word is a run of bytes other than the ASCII space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). In UTF-8 those separators never occur inside a longer
character, so the work is done on the raw Arrow buffers without decoding.

Words and n-grams are 64-bit hashes. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, so that temporary arrays
# stay in cache; a longer text is one slice of its own.
SLICE_BYTES = 1 << 18

_U = np.uint64
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=_U) | _U(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = _U(0xD1342543DE82EF95)
_STEP_INVERSE = _U(pow(0xD1342543DE82EF95, -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to at least n - 1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, _U)
        known[0] = 1
        known = np.cumprod(known, dtype=_U)
        if n <= 8 * SLICE_BYTES:
            _powers[int(base)] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word (the splitmix64 finaliser)."""
    h = h ^ (h >> _U(30))
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                base: np.uint64, inverse: np.uint64) -> np.ndarray:
    """One hash for every run ``values[start:end]``, equal for equal runs wherever they lie."""
    total = np.zeros(len(values) + 1, _U)
    np.cumsum(values * powers(base, len(values))[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts])


@dataclass
class Slice:
    """Some rows of a batch: their bytes, and their words in order.

    ``first`` is the batch row of text 0; text ``i`` has the bytes
    ``offsets[i]:offsets[i + 1]`` and the words ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash per word; ``lower`` folds the letters A-Z."""
        table = _BYTE[_LOWER] if lower else _BYTE
        return _run_hashes(table[self.data], self.starts, self.ends, _BASE, _BASE_INVERSE)

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash per window of ``n`` words inside one text, and the windows' bounds per text."""
        counts = np.maximum(np.diff(self.bounds) - (n - 1), 0)
        bounds = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return _run_hashes(hashes, at, at + n, _STEP, _STEP_INVERSE), bounds


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def slices(texts: pa.Array | pa.ChunkedArray,
           in_word: Callable[[np.ndarray], np.ndarray] = lambda data: ~_SPACE[data]) -> Iterator[Slice]:
    """Split a batch of texts into slices with their words found. ``in_word`` tells which
    bytes belong to words, by default all but white space."""
    if not len(texts):
        return
    data, offsets = buffers(texts)
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row:last + 1] - offsets[row]
        part = data[offsets[row]:offsets[last]]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = in_word(part)
        edge = np.zeros(len(part) + 1, bool)  # between two texts
        edge[own] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Slice(row, part, own, starts, ends, np.searchsorted(starts, own))
        row = last


def joined(part: Slice, kept: np.ndarray) -> list[str]:
    """The kept words of every text, joined by one space. ``kept`` has a flag per word."""
    starts, lengths = part.starts[kept], (part.ends - part.starts)[kept] + 1
    to = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(to[-1]) + np.repeat(starts - to[:-1], lengths)
    data = np.append(part.data, np.uint8(32))[at]
    data[to[1:] - 1] = 32
    bounds = to[np.concatenate(([0], np.cumsum(kept)))[part.bounds]]
    data = data.tobytes()
    return [data[a:max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]


def in_batches(rows: pa.Table | pa.RecordBatch, size: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Pass a large result on in batches of at most ``size`` rows."""
    for start in range(0, rows.num_rows, size):
        yield rows.slice(start, size)
