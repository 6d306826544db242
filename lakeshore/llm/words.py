"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and the control characters
0x09-0x0D; A-Z count as a-z.  A polynomial running sum over the bytes gives
the hash of any stretch by one subtraction, so no Python code runs per word.
Text is worked on in pieces of about a megabyte, so that memory per text
grows with its number of words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeshore.shipping import ship_by_value

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither a letter nor a digit.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
WORD_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """Hashes of all words in row order; ``bounds[i]:bounds[i + 1]`` are row i's.

    ``starts`` and ``ends`` are byte positions within the slice's text.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def piece_ends(data: np.ndarray, bounds: np.ndarray, separates: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces that end after a separator or at a row's end."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):
            spaces = np.flatnonzero(separates[data[at:end]])
            row = bounds[np.searchsorted(bounds, end, "right") - 1]
            cut = max(row, at + spaces[-1] + 1 if len(spaces) else at)
            if cut <= at:  # one word fills the piece: take all of it
                cut = int(bounds[np.searchsorted(bounds, end, "right")])
                for look in range(end, cut, PIECE_BYTES):
                    later = np.flatnonzero(separates[data[look:min(look + PIECE_BYTES, cut)]])
                    if len(later):
                        cut = look + int(later[0]) + 1
                        break
            end = int(cut)
        yield at, end
        at = end


def hash_words(texts: pa.Array, separates: np.ndarray = IS_SPACE) -> Words:
    """Hash the runs of bytes that lie between separators."""
    data, bounds = text_bytes(texts)
    up, down = powers(BASE, PIECE_BYTES), powers(pow(BASE, -1, 2**64), PIECE_BYTES)
    hashes, starts, ends = [], [], []
    for at, end in piece_ends(data, bounds, separates):
        if end - at > len(up):
            up, down = powers(BASE, end - at), powers(pow(BASE, -1, 2**64), end - at)
        piece = LOWER[data[at:end]]
        space = separates[piece]
        first, last = ~space, ~space
        rows = np.unique(bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, end)]) - at
        solid = ~space[rows], ~space[rows - 1]
        first[1:] &= space[:-1]
        last[:-1] &= space[1:]
        first[rows], last[rows - 1] = solid
        start, stop = np.flatnonzero(first), np.flatnonzero(last)
        total = BYTE_VALUES[piece]
        total *= up[:end - at]
        before = total[start]
        np.cumsum(total, out=total)
        hashes.append(mix((total[stop] - total[start] + before) * down[start]))
        starts.append(start + at)
        ends.append(stop + at + 1)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, bounds), start, np.concatenate(ends))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and each row's bounds among them.

    A row with fewer words has one shingle, its whole sequence; a row
    without words has none.
    """
    counts = np.diff(words.bounds)
    own = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], own)
    out = np.repeat(np.minimum(counts, n), own).astype(np.uint64)
    short = np.repeat(counts, own)
    for k in range(n):
        if k == 0 or not (short <= k).any():
            out += words.hashes[at + k] * WORD_FACTORS[k]
        else:
            there = short > k
            out[there] += words.hashes[at[there] + k] * WORD_FACTORS[k]
    return mix(out), bounds


def spot(keys: np.ndarray) -> np.ndarray:
    """A bitmap that lets most values not among ``keys`` be skipped at once."""
    there = np.zeros(1 << 20, bool)
    there[(keys & np.uint64(len(there) - 1)).astype(np.int64)] = True
    return there


def among(hashes: np.ndarray, keys: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes found in sorted ``keys``, and where there."""
    at = np.flatnonzero(there[(hashes & np.uint64(len(there) - 1)).astype(np.int64)])
    place = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
    hit = keys[place] == hashes[at]
    return at[hit], place[hit]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts hold about ``limit`` bytes or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0)
        bounds = np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


ship_by_value(__name__)
