"""Hashed words and word shingles of whole texts, computed on Arrow buffers.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Work goes over arrays of bytes for many texts at a time, so there is no
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)

#: Other words: runs of anything but blanks and line breaks, in the case they have.
BETWEEN_BLANKS = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13)), _BYTES.astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19
_SHINGLE_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)

#: Bits of a shingle hash that stand beside the number of its text in one key.
KEY_BITS = 44


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows of a string column that hold about ``most_bytes`` of text
    (a longer text is a range of its own)."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1)
        yield at, end
        at = end


def text_column(column: pa.Array) -> pa.Array:
    """The column with empty texts for nulls and 32-bit offsets."""
    return column.cast(pa.string()).fill_null("") if column.null_count or column.type != pa.string() else column


def word_hashes(column: pa.Array, words: tuple[np.ndarray, np.ndarray] = (_LETTER, _FOLDED)) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and where each text's words
    begin in it (one entry more than there are texts). ``words`` says for every
    byte whether it belongs to words and what it counts as."""
    letter, folded = words
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letter[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at, size = 0, 0
    while at < len(starts):
        first = starts[at]
        last = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        length = int(ends[last - 1] - first)
        if length > size:
            size = max(length, _BLOCK) + 1
            powers, inverses = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(folded[data[first : first + length]] * powers[:length], out=sums[1:])
        s, e = starts[at:last] - first, ends[at:last] - first
        hashes[at:last] = (sums[e] - sums[s]) * inverses[s]
        at = last
    return mixed(hashes), np.searchsorted(starts, offsets)


def bags(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted set of five-word shingles of each text: ascending keys (the
    number of the text above ``KEY_BITS`` bits of shingle hash) and how often
    each shingle occurs. A text of one to four words has one shingle of them all."""
    counts = np.diff(begins)
    texts = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    left = np.repeat(begins[1:], counts) - np.arange(len(hashes))
    shingles = hashes * _SHINGLE_FACTORS[0]
    for k in range(1, SHINGLE_WORDS):
        shingles += np.where(left > k, padded[k : k + len(hashes)] * _SHINGLE_FACTORS[k], np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (np.repeat(counts, counts) == left)
    keys = (texts[whole] << np.uint64(KEY_BITS)) | (mixed(shingles[whole]) >> np.uint64(64 - KEY_BITS))
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))
