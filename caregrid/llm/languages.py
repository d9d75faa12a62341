"""Language identification that also follows texts which change language.

Every word gets a score for each language from the letters that follow one another in it. The
scripts in which a language is written narrow the candidates. A Viterbi pass over the words then
finds the spans of each language: changing costs a fixed penalty, so that single words which look
foreign don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.llm.words import in_slices
from caregrid.session import ship_package

#: First and last code point of scripts, after Unicode's block chart; letters elsewhere are script 0.
SCRIPTS = [
    ("Latin", 0x41, 0x24F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x370, 0x3FF), ("Greek", 0x1F00, 0x1FFF),
    ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F), ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x6FF),
    ("Arabic", 0x750, 0x77F), ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF), ("Gurmukhi", 0xA00, 0xA7F),
    ("Gujarati", 0xA80, 0xAFF), ("Tamil", 0xB80, 0xBFF), ("Telugu", 0xC00, 0xC7F), ("Kannada", 0xC80, 0xCFF),
    ("Malayalam", 0xD00, 0xD7F), ("Sinhala", 0xD80, 0xDFF), ("Thai", 0xE00, 0xE7F), ("Lao", 0xE80, 0xEFF),
    ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Ethiopic", 0x1200, 0x137F),
    ("Khmer", 0x1780, 0x17FF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x4DBF), ("Han", 0x4E00, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF), ("Han", 0x20000, 0x323AF),
]
_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]

#: Letter triples are counted under this many numbers.
TRIPLES = 1 << 16
#: Words in a row that one Viterbi step chain covers; longer texts are chained from such blocks.
BLOCK = 128


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 for anything else) and its script."""
    lower, script = np.zeros(0x110000, np.uint32), np.zeros(0x110000, np.uint8)
    for point in range(SCRIPTS[-1][2] + 1):  # no letter lies beyond
        letter = chr(point)
        if letter.isalpha():
            small = letter.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    for name, first, last in SCRIPTS:
        script[first:last + 1] = _NAMES.index(name)
    return lower, script


@dataclass
class Words:
    """The words of some texts: for each letter the number of its triple; for each word its script."""

    triples: np.ndarray
    first: np.ndarray     # of each word, in triples
    scripts: np.ndarray
    start: np.ndarray     # of each word, in characters of its text
    end: np.ndarray
    bounds: np.ndarray    # of each text, in words


def split_words(texts: list[str | None]) -> Words:
    """Find the runs of letters in texts."""
    lower, script = _letters()
    texts = [text or "" for text in texts]
    # A line end after each text keeps their words apart.
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    at = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts])))
    small = np.concatenate(([0], lower[points], [0])).astype(np.uint32)
    inside = small > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    letters = np.flatnonzero(inside[1:-1])
    number = (small[letters] * np.uint32(0x9E3779B1) + small[letters + 1] * np.uint32(0x85EBCA77)
              + small[letters + 2] * np.uint32(0xC2B2AE3D))
    number ^= number >> np.uint32(15)
    triples = (number * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    lengths = end - start
    bounds = np.searchsorted(start, at)
    offset = np.repeat(at[:-1], np.diff(bounds))
    return Words(triples, np.cumsum(lengths) - lengths, script[points[start]], start - offset, end - offset, bounds)


def language_spans(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word (Viterbi), where changing language costs ``penalty``.

    ``scores`` has a row per word and ``bounds`` cuts the rows into texts. Texts are cut into
    blocks; all blocks take a step together. A first pass finds the best score of each block for
    every language before and at its end, a pass over the blocks of each text picks these, and a last pass
    finds the words' languages between them.
    """
    words, languages = scores.shape
    if not words:
        return np.zeros(0, np.int64)
    sizes = np.diff(bounds)
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = bounds[:-1][text] + place * BLOCK
    length = np.minimum(bounds[1:][text] - first, BLOCK)
    order = np.argsort(-length, kind="stable")
    first, length, text, place = first[order], length[order], text[order], place[order]
    active = [int(np.searchsorted(-length, -step)) for step in range(int(length[0]))]

    # By block, language before it and language at its end.
    through = np.where(np.eye(languages, dtype=bool), 0.0, -np.inf)[None].repeat(len(first), axis=0).astype(np.float32)
    for step, n in enumerate(active):
        now = through[:n]
        np.maximum(now, now.max(axis=2, keepdims=True) - penalty, out=now)
        now += scores[first[:n] + step][:, None, :]

    # Along each text, block by block; all texts take a step together.
    where = np.empty((len(sizes), int(blocks.max())), np.int64)
    where[text, place] = np.arange(len(text))
    best, came = np.zeros((len(sizes), languages)), np.zeros((len(text), languages), np.int64)
    for step in range(where.shape[1]):
        own = np.flatnonzero(blocks > step)
        total = best[own][:, :, None] + through[where[own, step]]
        came[where[own, step]] = total.argmax(axis=1)
        best[own] = total.max(axis=1)
    ends, before = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    last = best.argmax(axis=1)
    for step in range(where.shape[1] - 1, -1, -1):
        own = np.flatnonzero(blocks > step)
        block = where[own, step]
        ends[block] = last[own]
        before[block] = last[own] = came[block, last[own]]

    # Inside each block, from the language before it to the one at its end.
    value = np.full((len(text), languages), -np.inf, np.float32)
    value[np.arange(len(text)), before] = 0
    source = np.zeros((words, languages), np.uint8)
    for step, n in enumerate(active):
        now = value[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - penalty
        source[first[:n] + step] = np.where(jump > now, top[:, None], np.arange(languages))
        value[:n] = np.maximum(now, jump) + scores[first[:n] + step]
    path = np.zeros(words, np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        own = first[:n] + step
        path[own] = ends[:n]
        ends[:n] = source[own, ends[:n]]
    return path


@dataclass
class LanguageModel:
    """What the letters of a word say about its language."""

    languages: list[str]
    scores: np.ndarray    # by triple and language: natural logarithm of its share
    scripts: np.ndarray   # by script and language: whether the language is written in it


def learn_languages(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModel:
    """Learn from labelled texts (``text``, ``lang``), about ``texts_per_language`` of each language.

    The texts are picked by a hash of their content, so the same table gives the same model. Rows
    with a null text or language don't count.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counts = {row.lang: row["count"] for row in labelled.select("lang").dropna().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((TRIPLES, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    languages = sorted(counts)
    share = F.create_map(*[x for lang in languages
                           for x in (F.lit(lang), F.lit(min(1.0, texts_per_language / counts[lang])))])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.zeros((len(languages), TRIPLES), np.int64)
        scripts = np.zeros((len(languages), len(_NAMES)), np.int64)
        for batch in in_slices(batches, "text", 2_000_000):
            words = split_words(batch.column("text").to_pylist())
            own = np.repeat([languages.index(lang) for lang in batch.column("lang").to_pylist()], np.diff(words.bounds))
            letters = np.diff(np.append(words.first, len(words.triples)))
            np.add.at(triples, (np.repeat(own, letters), words.triples), 1)
            np.add.at(scripts, (own, words.scripts), letters)
        for lang, (row, written) in enumerate(zip(triples, scripts, strict=True)):
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen) + len(written), lang), pa.int32()),
                 pa.array(np.concatenate((seen, TRIPLES + np.arange(len(written)))), pa.int32()),
                 pa.array(np.concatenate((row[seen], written)), pa.int64())], ["lang", "feature", "n"])

    # At most a row for each language and triple, whatever the corpus.
    found = (picked.mapInArrow(count, "lang int, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros((len(languages), TRIPLES + len(_NAMES)))
    totals[found["lang"], found["feature"]] = found["n"]
    triples, scripts = totals[:, :TRIPLES] + 0.1, totals[:, TRIPLES:]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True))
    written = scripts > 0.01 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, scores.T.astype(np.float32).copy(), written.T.copy())


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> pd.DataFrame:
    """The main language of each text, its share of the letters, and the spans of all languages."""
    words = split_words(texts)
    none = pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "spans": [[] for _ in texts]})
    if not len(words.first) or not model.languages:
        return none
    letters = np.diff(np.append(words.first, len(words.triples)))
    scores = np.add.reduceat(model.scores[words.triples], words.first, axis=0)
    allowed = model.scripts[words.scripts]
    readable = allowed.any(axis=1)
    # A language that isn't written in the word's script is out; a script of no language says nothing.
    scores = np.where(allowed, scores, scores.min() - 10 * penalty)
    scores[~readable] = 0
    path = language_spans(scores, words.bounds, penalty)

    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    tallied = np.zeros((len(texts), len(model.languages)))
    np.add.at(tallied, (text[readable], path[readable]), letters[readable])
    total = np.bincount(text, letters, len(texts))
    main = tallied.argmax(axis=1)
    found = total > 0
    none.loc[found, "lang_pred"] = np.array(model.languages, object)[main[found]]
    none["score"] = np.where(found, tallied[np.arange(len(texts)), main] / np.maximum(total, 1), 0.0)

    label = np.where(readable, path, -1)
    opens = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (label[1:] != label[:-1]))))
    closes = np.append(opens[1:], len(text)) - 1
    names = [*model.languages, "und"]
    spans: list[list[dict]] = [[] for _ in texts]
    for i, start, end, lang in zip(text[opens].tolist(), words.start[opens].tolist(), words.end[closes].tolist(),
                                   label[opens].tolist(), strict=True):
        spans[i].append({"start": start, "end": end, "lang": names[lang]})
    none["spans"] = spans
    return none


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: Column | str, penalty: float = 12.0) -> DataFrame:
    """Find the languages of every text of ``docs``, read as a whole.

    Returns the ``keep`` columns and ``lang_pred`` (the language with most letters), ``score`` (its share of all
    letters, 0 to 1) and ``spans`` (``start``, ``end`` in characters and ``lang``). Null texts and
    texts without a letter are ``und`` with score 0, and so is every text if the model has no
    language. Letters in a script that no learned language uses make spans of ``und``.
    """
    ship_package(docs.sparkSession)
    text = "_text_to_label"
    rows = docs.select(*keep, F.col("text").cast("string").alias(text))
    kept = rows.drop(text).schema
    schema = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text, 2_000_000):
            found = label_texts(batch.column(text).to_pylist(), model, penalty)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found["lang_pred"], pa.string()), pa.array(found["score"], pa.float64()),
                 pa.array(found["spans"].tolist(), schema)], [*batch.schema.names[:-1], "lang_pred", "score", "spans"])

    out = (kept.add("lang_pred", "string").add("score", "double")
           .add("spans", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("lang", "string"))))
    return rows.mapInArrow(label, out)
