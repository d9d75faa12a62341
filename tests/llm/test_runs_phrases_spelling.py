"""Runs of words, phrase fingerprints and spelling variants, on texts made up for the tests, against plain Python."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caregrid.llm import phrases, runs, spelling
from caregrid.llm.words import mix


def runs_of(words, repeats, least):
    """Runs by trying every period, each stretch with its smallest."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(least, repeats * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def words_with_repeats(rnd):
    words = [rnd.randint(1, rnd.randint(1, 4)) for _ in range(rnd.randint(0, 90))]
    if words and rnd.random() < 0.6:
        start, period = rnd.randrange(len(words)), rnd.randint(1, 12)
        words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize(("repeats", "least"), [(2, 2), (3, 6), (4, 6)])
def test_runs_equal_a_search_over_all_periods(repeats, least):
    rnd = random.Random(repeats)
    for _ in range(300):
        texts = [words_with_repeats(rnd) for _ in range(rnd.randint(0, 4))]
        texts += texts[:1]
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in texts]))).astype(np.int64)
        found = runs.catch_runs(mix(np.array([w for x in texts for w in x], np.uint64)), bounds, repeats, least)
        assert found.tolist() == [[i, *run] for i, x in enumerate(texts) for run in runs_of(x, repeats, least)]


def test_repeats_are_cut_down_to_one_period(spark):
    texts = [None, "", " \t\n", "a", "x " + "a b " * 5 + "y", "no  no no\tno no no", "a " * 40_000, "x " + "a b " * 5 + "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("z"))
    found = {row.doc_id: row for row in runs.find_repeats(docs, "doc_id", "size").collect()}
    assert [found[i].collapsed for i in range(8)] == ["", "", "", "a", "x a b y", "no", "a", "x a b y"]
    assert [tuple(x) for x in found[4].runs] == [(1, 10, 2)] and [tuple(x) for x in found[6].runs] == [(0, 40_000, 1)]
    assert found[3].runs == [] and found[3].size == "z"
    assert runs.find_repeats(docs.limit(0), "doc_id").collect() == []


def sentence(rnd, n):
    return " ".join("".join(rnd.choices("aeioulnrst", k=rnd.randint(1, 9))) for _ in range(n))


def test_a_shared_passage_gets_the_same_phrases_wherever_it_stands(spark):
    rnd = random.Random(1)
    passage = sentence(rnd, 200)
    docs = spark.createDataFrame([(0, passage), (1, sentence(rnd, 37) + passage + "é" * 300), (2, None), (3, "a")],
                                 "doc_id long, text string")
    for level in (1, 2, 3):
        found = {0: {}, 1: {}}
        for row in phrases.text_phrases(docs, "doc_id", level=level).where("doc_id < 2").collect():
            found[row.doc_id][row.start] = (row.length, row.phrase)
        offset = len(docs.where("doc_id = 1").first().text.partition(passage)[0])
        moved = {start - offset: phrase for start, phrase in found[1].items()}
        inside = [start for start in found[0] if 50 * level < start < len(passage) - 50 * level]
        assert inside and all(moved[start] == found[0][start] for start in inside)
        assert sum(length for length, _ in found[0].values()) == len(passage)


def test_fingerprints_tell_edited_texts_from_others(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(60):
        text = sentence(rnd, rnd.randint(30, 400))
        rows.append((i, text, text[:len(text) * 2 // 3] + sentence(rnd, 60), sentence(rnd, 100), "x"))
    odd = [None, "", "a", "aaaa", "ab", "日本", "word " * 5000]
    rows += [(100 + i, text, text, "other words", "x") for i, text in enumerate(odd)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, lang string")
    found = (phrases.fingerprint_texts(docs, {"text": "a", "edited": "b", "other": "c"})
             .select("doc_id", "a", "b", phrases.likeness(F.col("a"), F.col("b")).alias("near"),
                     phrases.likeness(F.col("a"), F.col("c")).alias("far"),
                     phrases.likeness(F.col("a"), F.lit(None).cast("string")).alias("none")).collect())
    for row in found:
        assert len(row.a) == 128 and row.none is None
        assert row.near == 1 and row.a == row.b if row.doc_id >= 100 else 0.3 < row.near < 1
        assert row.far < 0.25
    assert len({row.a for row in found}) == 60 + len(odd) - 1
    assert phrases.fingerprint_texts(docs.limit(0), {"text": "a"}).columns == ["doc_id", "edited", "other", "lang", "a"]


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(words, shortest, least, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= shortest).items() if n >= least}
    near = {w: [(-counts[x], x) for x in counts if one_apart(w, x)] for w in counts}
    form = {w: min(x)[1] if x and -min(x)[0] >= ratio * counts[w] else None for w, x in near.items()}
    found = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
    return found


@pytest.mark.parametrize("part", [100_000, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, part):
    """Also where so many words begin or end alike that they are indexed in parts."""
    monkeypatch.setattr(spelling, "PART", part)
    rnd = random.Random(part)
    words = ["".join(rnd.choices("abé", k=rnd.randint(3, 7))) for _ in range(400)]
    words += [w + rnd.choice("abé𝒳") for w in words[:60]] + [None, "", "ab", "b" * 3000, "b" * 3001]
    rows = [(word, i) for i, word in enumerate(words) for _ in range(rnd.choice([1, 2, 5, 40, 900]))]
    table = spark.createDataFrame(rows, "word string, n long").repartition(5)
    found = spelling.group_variants(table, shortest=4, least=2, ratio=3).collect()
    expected = grouped([word for word, _ in rows], 4, 2, 3)
    assert {row.word: tuple(row)[1:] for row in found} == expected and len(found) == len(expected)
    assert any(x[0] and x[0] != x[1] for x in expected.values())


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
