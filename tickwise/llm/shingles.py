"""Hashes of word shingles, computed for many texts at once from their UTF-8 bytes.

Words are what ASCII white space separates, with A-Z lower-cased. A text of fewer words than a
shingle has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20  # texts are hashed in slices of about this size, a longer text on its own
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return mix(codes + np.uint64(1)), space


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; null texts are empty."""
    flat = texts.cast(pa.large_string()).fill_null("")
    if not len(flat):
        return
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(flat):
        end = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(flat))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, bounds)`` per slice: row ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    Hashes are unsigned 64-bit, in text order, with repeats.
    """
    code_of, is_space = _byte_tables()
    powers = inverses = np.zeros(0, np.uint64)
    for first, _, data, offsets in text_slices(texts):
        n = len(data)
        if len(powers) < n + 1:
            powers, inverses = _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)
        word = ~is_space[data]
        begins, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
        begins[:n], ends[1:] = word, word
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        begins[1:n] &= ~word[:-1] | cut[1:n]
        ends[1:n] &= ~word[1:] | cut[1:n]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(code_of[data] * powers[:n], out=sums[1:])
        words = mix((sums[end] - sums[start]) * inverses[start])
        per_text = np.searchsorted(start, offsets)
        last = np.repeat(per_text[1:], np.diff(per_text))  # end of the text that each word is in
        at = np.arange(len(words))
        hashes = np.zeros(len(words), np.uint64)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        for k in range(width):
            part = padded[k : k + len(words)] * np.uint64(2 * k * 0x5851F42D4C957F2D % (1 << 64) + 1)
            hashes += np.where(at + k < last, part, np.uint64(0))
        whole = at + width <= last
        whole[per_text[:-1][np.diff(per_text) > 0]] = True  # a short text's only shingle
        bounds = np.concatenate([[0], np.cumsum(whole)])[per_text]
        yield first, mix(hashes[whole]), bounds


def row_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle hashes of one text after another."""
    for _, hashes, bounds in shingle_hashes(texts, width):
        for i in range(len(bounds) - 1):
            yield hashes[bounds[i] : bounds[i + 1]]
