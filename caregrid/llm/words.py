"""Whole texts as numbered words, without a Python object per word.

A word is a run of bytes other than ASCII space and the controls tab to carriage return. The
functions read the UTF-8 buffer of an Arrow string column directly and give every word a 64-bit
number, so tasks count, compare and group words as NumPy arrays. Two different words share a
number with a chance of about one in 2^64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are numbered in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 250_000

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: By length: the bits that a word of up to eight bytes fills in a little-endian load.
_FILLED = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
_LONG_WORD = 256


def mix(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finisher of SplitMix64)."""
    x = numbers.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def in_slices(batches: Iterable[pa.RecordBatch], column: str,
              size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, and a text at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their summed counts, and where each key was first found."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts, order[first]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of each text in them; null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), bounds


def _slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into slices that end at a separator or between texts."""
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        to = min(at + SLICE_BYTES, end)
        while to < end and not _SEPARATOR[data[to]]:
            step = np.flatnonzero(_SEPARATOR[data[to:to + 4096]])
            to = min(to + (int(step[0]) if len(step) else 4096), end)
        yield at, to
        at = to


def _hash_words(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each word, read eight bytes at a time; all words take a step together."""
    padded = np.concatenate((letters, np.zeros(8, np.uint8)))
    loads = np.ndarray(len(letters) + 1, "<u8", padded, strides=(1,))
    numbers = lengths.astype(np.uint64)
    active, at, left = slice(None), starts, np.where(lengths <= _LONG_WORD, lengths, 0)
    while len(at):
        numbers[active] = mix(numbers[active] ^ (loads[at] & _FILLED[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        active = more if isinstance(active, slice) else active[more]
        at, left = at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = letters[starts[i]:starts[i] + lengths[i]]
        numbers[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return numbers


def number_words(texts: pa.Array, lower: bool = False,
                 endings: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Number the words of every text.

    Returns the numbers of all words in reading order, the bounds of each text in them (one more
    than there are texts) and, with ``endings``, a number for the last three bytes of each word.
    ``lower`` folds A-Z only.
    """
    data, bounds = text_buffer(texts)
    numbers, positions, tails = [], [], []
    for at, to in _slices(data, bounds):
        part = data[at:to]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not(_SEPARATOR[part], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        # A text's end separates words too, whether or not a separator stands there.
        cuts = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, to)] - at
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        if len(cuts):
            starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        if not len(starts):
            continue
        letters = _LOWER[part] if lower else part
        lengths = ends - starts
        numbers.append(_hash_words(letters, starts, lengths))
        positions.append(starts + at)
        if endings:
            # The word's last three bytes, or all of a shorter word.
            size = np.minimum(lengths, 3)
            tails.append(_hash_words(letters, ends - size, size))
    if not numbers:
        empty = np.zeros(0, np.uint64)
        return empty, np.zeros(len(bounds), np.int64), empty if endings else None
    return (np.concatenate(numbers), np.searchsorted(np.concatenate(positions), bounds),
            np.concatenate(tails) if endings else None)
