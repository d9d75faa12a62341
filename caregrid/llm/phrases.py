"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on. Where to cut follows from the
nearest neighbours alone: equal symbols in a row count as one, deterministic coin tossing turns the
others into labels from 0 to 5 that differ from one symbol to the next, and a phrase begins at each
label that is larger than both of its neighbours. A phrase is named by a hash of the names in it. So
wherever a passage stands, it is cut alike and gets the same names, but for a few phrases at its ends.

A fingerprint holds 128 MinHash values of the names, four bits each; names of passages that two texts
share make their fingerprints alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.jaccard import HASHES, minhashes
from caregrid.llm.words import in_slices, mix, text_buffer
from caregrid.session import ship_package

#: Fingerprints hold the phrases from this level on. Those of level 2 have about 6 bytes, and those of each
#: further level 2.5 times as many.
LEVEL = 2
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_DEBRUIJN = np.uint64(0x03F79D71B4CB0A89)
_PLACE = np.zeros(64, np.uint8)
_PLACE[((_DEBRUIJN << np.arange(64, dtype=np.uint64)) >> np.uint64(58)).astype(np.int64)] = np.arange(64)


def _toss(last: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Twice the lowest place where a number's bits differ from those of the one before, and its own bit there."""
    differ = last ^ own
    place = _PLACE[((differ & -differ) * _DEBRUIJN >> np.uint64(58)).astype(np.uint8)]
    return 2 * place + ((own >> place.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)


#: The tosses for numbers below 256, looked up by both numbers.
_TOSSED = _toss(*(x.ravel().astype(np.uint64) for x in np.meshgrid(np.arange(256), np.arange(256), indexing="ij")))
#: Names for a byte at each place of a phrase.
_BYTES = mix(np.arange(16 * 256, dtype=np.uint64) + _GOLD)


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from 0 to 5 that differ between neighbours; ``first`` are the places where texts begin."""
    labels = names
    for _ in range(3 if names.dtype == np.uint8 else 4):
        last = np.empty_like(labels)
        last[1:] = labels[:-1]
        last[first] = labels[first] ^ labels.dtype.type(1)
        labels = _toss(last, labels) if labels.dtype == np.uint64 else _TOSSED[last.astype(np.uint16) * 256 + labels]
    return labels


def join_phrases(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut several sequences of names into phrases, each longer than one name but at the ends.

    ``bounds`` are those of the sequences, none of them empty. Returns where phrases begin and their names.
    """
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[bounds[:-1]] = True
    at = np.flatnonzero(new)
    own, first = names[at], np.searchsorted(at, bounds[:-1])
    times = np.diff(at, append=len(names))
    labels = _labels(own, first)
    opens = np.zeros(len(at), bool)
    opens[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    opens[first[1:] - 1] = False
    opens[first] = True
    starts = np.flatnonzero(opens)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    if own.dtype == np.uint8:
        parts = _BYTES[(place & 15) * 256 + own]
    else:
        parts = mix(own + place.astype(np.uint64) * _GOLD)
    often = np.flatnonzero(times > 1)
    parts[often] = mix(parts[often] + times[often].astype(np.uint64))
    return at[starts], mix(np.add.reduceat(parts, starts))


def parse_texts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parse texts, given as bytes and bounds, level by level, until each is a single phrase.

    Yields for each level the text, the first byte and the name of every phrase. A text that is a phrase
    is not joined further, and empty texts have none.
    """
    text = np.flatnonzero(np.diff(bounds))
    starts, names = np.arange(bounds[0], bounds[-1]), data[bounds[0]:bounds[-1]]
    cuts = np.append(bounds[text], bounds[-1]) - bounds[0]
    while len(text):
        at, names = join_phrases(names, cuts)
        starts, cuts = starts[at], np.searchsorted(at, cuts)
        yield np.repeat(text, np.diff(cuts)), starts, names
        more = np.diff(cuts) > 1
        left = np.repeat(more, np.diff(cuts))
        text, starts, names = text[more], starts[left], names[left]
        cuts = np.concatenate(([0], np.cumsum(np.diff(cuts)[more])))


def fingerprints(texts: pa.Array, level: int = LEVEL) -> pa.Array:
    """A fingerprint of each text, as 128 hexadecimal digits; null texts count as empty."""
    data, bounds = text_buffer(texts)
    n = len(bounds) - 1
    # An empty text has one name of its own; a text that is a phrase early on has that phrase's.
    texts_of, names_of = [np.flatnonzero(np.diff(bounds) == 0)], [np.full(int((np.diff(bounds) == 0).sum()), _GOLD)]
    for depth, (text, _, names) in enumerate(parse_texts(data, bounds), 1):
        kept = np.ones(len(text), bool) if depth >= level else np.bincount(text, minlength=n)[text] == 1
        texts_of.append(text[kept])
        names_of.append(names[kept])
    text = np.concatenate(texts_of)
    order = np.argsort(text, kind="stable")
    values = minhashes(np.concatenate(names_of)[order], np.searchsorted(text[order], np.arange(n + 1))) if n else []
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)
    found = digits[(np.asarray(values, np.uint32).reshape(n, HASHES) * np.uint32(0x9E3779B1)) >> np.uint32(28)]
    ends = np.arange(n + 1, dtype=np.int32) * HASHES
    return pa.StringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(found)))


def likeness(one: Column, other: Column) -> Column:
    """The share of phrases that two texts have in common, from 0 to 1, estimated from their fingerprints.

    Equal fingerprints give 1, a null one null.
    """

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = pc.or_(a.is_null(), b.is_null())
        digits = [text_buffer(x.fill_null("0" * HASHES)) for x in (a, b)]
        left, right = (data[bounds[0]:bounds[-1]].reshape(-1, HASHES) for data, bounds in digits)
        # One digit in 16 agrees by chance.
        shared = np.clip(((left == right).mean(axis=1) - 1 / 16) / (15 / 16), 0, 1)
        return pc.if_else(missing, None, pa.array(2 * shared / (1 + shared)))

    return compare(one, other)


def fingerprint_texts(docs: DataFrame, texts: Mapping[str, str], level: int = LEVEL) -> DataFrame:
    """Replace text columns of ``docs`` by fingerprints of the whole texts.

    ``texts`` gives the new column for each text column; new names replace columns that have them.
    Equal texts have equal fingerprints, whatever rows they are in. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*[c for c in docs.columns if c not in texts and c not in texts.values()],
                       *[F.col(text).cast("string").alias(new) for text, new in texts.items()])
    news = list(texts.values())

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices([batch], news[0], 2_000_000):
                for new in news:
                    found = pa.concat_arrays([fingerprints(x.column(new), level)
                                              for x in in_slices([part], new, 2_000_000)])
                    part = part.set_column(part.schema.get_field_index(new), new, found)
                yield part

    return rows.mapInArrow(fingerprint, rows.schema)


def text_phrases(docs: DataFrame, *keep: Column | str, level: int = LEVEL) -> DataFrame:
    """The phrases of one level in every whole ``text``: a passage that texts share has the same names in each.

    Returns the ``keep`` columns, ``start`` and ``length`` in bytes of UTF-8, and ``phrase`` (the name), a row
    for each phrase. Texts that are a single phrase before this level, and empty and null ones, have no rows.
    """
    ship_package(docs.sparkSession)
    text = "_text_to_parse"
    rows = docs.select(*keep, F.col("text").cast("string").alias(text))
    kept = rows.drop(text).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text, 2_000_000):
            data, bounds = text_buffer(batch.column(text))
            for depth, (own, starts, names) in enumerate(parse_texts(data, bounds), 1):
                if depth == level:
                    ends = np.append(starts[1:], 0)
                    last = np.flatnonzero(np.diff(own, append=-1))
                    ends[last] = bounds[own[last] + 1]
                    found = [pa.array(starts - bounds[own]), pa.array(ends - starts), pa.array(names.view(np.int64))]
                    columns = batch.select(batch.schema.names[:-1]).take(pa.array(own)).columns
                    yield pa.RecordBatch.from_arrays([*columns, *found], [*batch.schema.names[:-1], "start", "length", "phrase"])
                    break

    return rows.mapInArrow(parse, kept.add("start", "long").add("length", "long").add("phrase", "long"))
