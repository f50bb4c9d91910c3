"""Words of UTF-8 texts and their Rabin-Karp hashes, computed on whole Arrow buffers.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. Hashes
are polynomials modulo 2**64 over a table of 64-bit byte values, read from
prefix sums, so that a batch costs a few array passes and no Python object per
word. Two different words or windows share a hash with a probability of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20260301)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASES = {"byte": 0x9E3779B97F4A7C13, "word": 0xC2B2AE3D27D4EB4B}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes of text hashed at a time; bounds the arrays that one step needs.
SLICE_BYTES = 1 << 20


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse, modulo 2**64."""
    known = _POWERS.get(kind)
    if known is None or len(known[0]) < n:
        size, both = max(1 << 16, n * 5 // 4), []
        for base in (_BASES[kind], pow(_BASES[kind], -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        known = _POWERS[kind] = tuple(both)
    return known[0][:n], known[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """Hash of ``values[s:e]`` for every range, independent of where it lies."""
    power, inverse = _powers(kind, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``max_bytes``.

    NULL texts are empty. A text longer than the limit is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each text's words begin (one entry more than texts)."""
    inside = _IN_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
    return _range_hashes(values, starts, ends, "byte"), np.searchsorted(starts, offsets)


class Lines(NamedTuple):
    """Lines of a slice: where each begins and ends, its text's index, and the hash and the code points of its key."""

    begins: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    keys: np.ndarray
    chars: np.ndarray


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """All lines of a slice; a line's key lacks the white space around it and has A-Z in lower case."""
    breaks = np.flatnonzero(data == 10)
    begins, ends = np.sort(np.r_[offsets[:-1], breaks + 1]), np.sort(np.r_[breaks, offsets[1:]])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    solid = np.flatnonzero(_IN_WORD[data])
    first, past = np.searchsorted(solid, begins), np.searchsorted(solid, ends)
    starts, stops = begins.copy(), begins.copy()
    filled = past > first
    starts[filled], stops[filled] = solid[first[filled]], solid[past[filled] - 1] + 1
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return Lines(begins, ends, text, _range_hashes(_LOWER_VALUES[data], starts, stops, "byte"), chars[stops] - chars[starts])


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width``-word window inside one text, and the text (its index) of each."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    return _range_hashes(words, starts, starts + width, "word"), text


def sequence_hash(words: np.ndarray) -> np.ndarray:
    """One hash for a whole sequence of words, as an array of length one."""
    return _range_hashes(words, np.array([0]), np.array([len(words)]), "word")


def to_planes(values: np.ndarray) -> bytes:
    """64-bit values as eight byte planes: in sorted or close values most planes are runs, which shuffles compress."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(blob: bytes) -> np.ndarray:
    """The values (unsigned) of :func:`to_planes`."""
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
