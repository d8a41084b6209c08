"""Words and word windows of Arrow string columns, as 64-bit fingerprints.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Fingerprints come straight from the UTF-8 buffer with numpy,
so no Python string is made per word. Memory is bounded by PIECE_BYTES of text at a
time, whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SPAN = 64
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, (_SPAN, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_TABLE[:, _SPACE] = 0
_FOLDED = _TABLE.copy()
_FOLDED[:, 65:91] = _TABLE[:, 97:123]
_FOLDED[:, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0
_TABLE, _FOLDED = _TABLE.ravel(), _FOLDED.ravel()
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a column: text k owns the words ``first[k]:first[k + 1]``."""

    hashes: np.ndarray  # uint64 fingerprint of each word
    starts: np.ndarray  # byte position of each word in ``data``
    first: np.ndarray
    data: np.ndarray  # uint8 text of the whole column
    bounds: np.ndarray  # byte bounds of each text in ``data``


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit fingerprints evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], text_col: str, size: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch[text_col])
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut batches between groups, for rows in the order of an integer ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def words_of(column: pa.Array, folded: bool = False) -> Words:
    """Find and fingerprint every word of a string column.

    Folded fingerprints ignore the case of ASCII letters and punctuation after a word.
    """
    data, bounds = text_bytes(column)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = ~space[heads]
    starts = np.flatnonzero(begins)
    return Words(word_hashes(data, starts, folded), starts, np.searchsorted(starts, bounds), data, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, folded: bool = False) -> np.ndarray:
    """Fingerprint of the word at each of ``starts``; white space after it counts for nothing."""
    table = _FOLDED if folded else _TABLE
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        own = starts[at:to]
        piece = data[own[0]:end]
        place = np.arange(len(piece)) - np.repeat(own - own[0], np.diff(own, append=end))
        value = table[(place & (_SPAN - 1)) * 256 + piece]
        if len(piece) > _SPAN and place.max() >= _SPAN:
            value = value * ((place // _SPAN) * 2 + 1).astype(np.uint64)
        hashes[at:to] = np.add.reduceat(value, own - own[0])
        at = to
    return mix(hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of ``size`` consecutive words, by a rolling polynomial.

    Windows that cross from one text into the next are included; see window_owners.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + hashes[k:k + n]
        return mix(total)
    powers = np.full(len(hashes), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    inverse = np.full(n, _BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[size:] - sums[:n]) * inverse)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that holds it."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def inside(first: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` words at each word lies within one text."""
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    owner = owners(first)
    return owner[:n] == owner[size - 1:]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and fingerprint of every run of ``size`` words; a shorter text is one run."""
    fit = inside(words.first, size)
    hashes = window_hashes(words.hashes, size)[fit]
    owner = owners(words.first)[:len(fit)][fit]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [window_hashes(words.hashes[words.first[k]:words.first[k + 1]], int(count[k])) for k in short]
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, *whole])
    return owner, hashes
