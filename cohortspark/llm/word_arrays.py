"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Whole batches are hashed at once: each byte gets a random number, a word's
hash is the polynomial of its bytes, taken from running sums.  Different words
share a hash with a chance of about 2**-60.  Separators are ASCII bytes, which
never occur inside another UTF-8 character, so bytes can stand for characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 15
BASE = 0x9E3779B97F4A7C15
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII characters but letters and digits.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of successive rows of at most ``most_bytes``, or of one longer row. Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        last = min(last, first + SLICE_ROWS)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def byte_values(separators: bytes) -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z, separators have 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n-1 and their inverses modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each row, ending with their total."""
    values = byte_values(separators)
    inside = (values != 0)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):  # long texts are hashed piece by piece, cut between words
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(stops, low + SLICE_BYTES, "right")))
        high = stops[upto - 1]
        up, down = powers(1 << max(19, int(high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[done:upto] - low, stops[done:upto] - low
        hashes[done:upto] = mix((sums[b] - sums[a]) * down[a])
        done = upto
    return hashes, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words and its row; a row of fewer words, but not none, is one run."""
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    left = before[1:][rows] - np.arange(len(hashes))
    total, factor = np.zeros(len(hashes), np.uint64), 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        n = max(0, len(hashes) - k)
        total[:n] += np.where(left[:n] > k, hashes[k:] * np.uint64(factor), np.uint64(0))
    first = np.zeros(len(hashes), bool)
    first[before[:-1][np.diff(before) > 0]] = True
    keep = (left >= width) | first
    return mix(total[keep] + np.minimum(left[keep], width).astype(np.uint64)), rows[keep]
