"""Runs of repeated word sequences, found by catching squares with blocks of power-of-two length.

A square is a stretch of words that comes twice in a row; squares of one period that overlap make
a run. Whenever a block of ``c`` words ends at a multiple of ``c``, a catcher is set for it. It lives
while the next ``4 c`` words are appended and compares the last ``c`` words with its block after each
of them. If they agree at a distance from ``2 c`` to ``4 c``, that distance is the period of a possible
square, and comparing word by word to both sides gives the run that it belongs to. Every run holds a
block of the fitting length, so none is missed. For periods of one word, neighbours are compared.

A task reads the words of many texts at once: one array comparison advances all catchers of a length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.llm.words import in_slices, mix, number_words
from caregrid.session import ship_package

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _agreement(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start`` in which each word equals the one ``period`` later."""
    end, step, last = start, 64, len(words) - period
    while end < last:
        same = words[end:min(end + step, last)] == words[end + period:min(end + step, last) + period]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), step * 2
    step = 64
    while start > 0:
        low = max(start - step, 0)
        same = words[low:start] == words[low + period:start + period]
        if not same.all():
            start -= int(same[::-1].argmin())
            break
        start, step = low, step * 2
    return start, end


def _covered(runs: list[tuple[int, int, int]], longest: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies inside a run whose period is at most ``longest``."""
    known = np.array(sorted((start, end) for start, end, period in runs if period <= longest)).reshape(-1, 2)
    if not len(known):
        return np.zeros(len(starts), bool)
    reach = np.concatenate(([0], np.maximum.accumulate(known[:, 1])))
    return reach[np.searchsorted(known[:, 0], starts, "right")] >= ends


def catch_runs(words: np.ndarray, bounds: np.ndarray, repeats: int = 2, least: int = 2) -> np.ndarray:
    """All runs in several texts, given as numbered words and the bounds of each text in them.

    A run is a stretch with smallest period q, of at least ``repeats * q`` words (two times or more)
    and at least ``least``, that no neighbouring word extends. Returns rows of text, first word in it,
    length and period, in this order.
    """
    texts = np.arange(len(bounds) - 1)
    sizes = np.diff(bounds) + 1
    opens = np.concatenate(([0], np.cumsum(sizes)))
    # Every text ends in a mark of its own, so nothing agrees across it.
    marked = np.insert(words, bounds[1:], mix(texts.astype(np.uint64) + _ODD)) if len(texts) else words
    same = np.concatenate(([False], marked[1:] == marked[:-1], [False])) if len(marked) else np.zeros(2, bool)
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] + 1 >= repeats]
    runs = [(start, end + 1, 1) for start, end in edges.tolist()]

    block, tail, place = 1, marked, np.arange(len(marked))
    while True:
        # Texts that are too short for a run of these periods are left out from here on.
        long = sizes > repeats * 2 * block
        if not long.all():
            kept = np.repeat(long, sizes)
            tail, place, sizes = tail[kept], place[kept], sizes[long]
        if not len(sizes):
            break
        table = np.concatenate((tail, np.zeros(-len(tail) % block, np.uint64))).reshape(-1, block)
        for distance in (2, 3):
            if len(table) <= distance:
                continue
            caught = table[distance:] == table[:-distance, :1]
            # A run's words agree with those one period later over this many whole blocks in a row.
            rows = ((repeats - 1) * distance * block - block + 1) // block
            if len(caught) < rows:
                continue
            first = caught[:len(caught) - rows + 1].copy()
            first[1:] &= ~caught[:len(caught) - rows]
            for i in range(1, rows):
                first &= caught[i:len(caught) - rows + 1 + i]
            row, late = np.nonzero(first)
            starts, periods = place[row * block], distance * block + late
            fresh = ~_covered(runs, block, starts, starts + periods + block)
            for start, period in zip(starts[fresh].tolist(), periods[fresh].tolist(), strict=True):
                start, end = _agreement(marked, start, period)
                if end - start >= (repeats - 1) * period:
                    runs.append((start, end + period, period))
        # The last 2 c words are told apart by the two blocks of c in them.
        after = np.concatenate((tail[block:], np.zeros(min(block, len(tail)), np.uint64)))
        tail = tail * _ODD + after
        tail ^= tail >> np.uint64(29)
        block *= 2

    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in runs:
        # A run is caught again at multiples of its period.
        if end - start >= least:
            smallest[start, end] = min(period, smallest.get((start, end), period))
    if not smallest:
        return np.zeros((0, 4), np.int64)
    found = np.array([(start, end - start, period) for (start, end), period in smallest.items()], np.int64)
    text = np.searchsorted(opens, found[:, 0], "right") - 1
    found = np.column_stack((text, found[:, 0] - opens[text], found[:, 1:]))
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words but for those that a run (start, length, period) holds after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def find_repeats(docs: DataFrame, *keep: Column | str, repeats: int = 4, least: int = 6) -> DataFrame:
    """Find the runs of repeated words in every whole ``text`` of ``docs``.

    Returns the ``keep`` columns and ``runs`` (``start``, ``length``, ``period`` in words, by start and
    period; see :func:`catch_runs`) and ``collapsed``, the words joined by single spaces, each run cut down
    to its first period. Words are runs of anything but ASCII white space. Null texts have no
    words. Repeated rows each get their result; kept columns should have other names than the two.
    """
    ship_package(docs.sparkSession)
    text = "_text_to_search"
    rows = docs.select(*keep, F.col("text").cast("string").alias(text))
    kept = rows.drop(text).schema
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text, 4_000_000):
            numbers, bounds, _ = number_words(batch.column(text))
            found = catch_runs(numbers, bounds, repeats, least)
            cuts = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
            spans = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(run))
            left = []
            for i, data in enumerate(batch.column(text).cast(pa.binary()).to_pylist()):
                words = (data or b"").split()
                if cuts[i] < cuts[i + 1]:
                    words = without_repeats(words, found[cuts[i]:cuts[i + 1], 1:].tolist())
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
                 pa.array(left, pa.binary()).cast(pa.string())], [*batch.schema.names[:-1], "runs", "collapsed"])

    spans = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    return rows.mapInArrow(search, kept.add("runs", T.ArrayType(spans)).add("collapsed", "string"))
