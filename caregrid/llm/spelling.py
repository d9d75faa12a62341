"""Spelling variants: words that differ by one letter, found in both directions of an FM-index.

Two words that differ by one inserted, deleted or replaced letter agree on their first halves or on
their last ones. So every word is looked up twice in an index of the vocabulary, written as one text
with a mark between words:

* its last half is matched exactly and extended to the left over the first half, allowing one error;
* its first half is matched exactly and extended to the right over the last half, allowing one error.

A match is an interval of ranks among the sorted suffixes of the text; a letter narrows the interval.
Extending to the right is done in the index of the reversed words. Words meet only those that share
their first letters (or last ones): each task indexes and searches the words that it was dealt.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.tables import saved
from caregrid.session import ship_package

#: About so many words are indexed together, at most so many that begin or end alike, and so many are
#: searched for at once.
GROUP, PART, TOGETHER = 10_000, 100_000, 8192


def _letters(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the bounds of each word in them."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return points, np.concatenate(([0], np.cumsum([len(word) for word in words]))).astype(np.int64)


class SuffixRanks:
    """An index of distinct words: which ranks the suffixes get that begin with a string.

    ``words`` come sorted. Rank ``i + 1`` among the suffixes that begin with a mark is word ``i``'s.
    """

    def __init__(self, words: Sequence[str]) -> None:
        points, bounds = _letters(words)
        self.alphabet = np.unique(points)
        # Every word has a mark before it, and the last one another after it.
        text = np.insert(np.searchsorted(self.alphabet, points) + 1, bounds, 0)
        marks = np.flatnonzero(text == 0)
        self.size, self.words = len(text), len(words)
        # Marks rank by place, as the words after them do. Ranks by 1, 2, 4, ... symbols then tell all suffixes apart.
        rank, span = text + len(marks) - 1, 1
        rank[marks] = np.arange(len(marks))
        while True:
            pairs = rank * (self.size + len(self.alphabet) + 1) + np.roll(rank, -span)
            order = np.argsort(pairs)
            new = np.concatenate(([0], np.cumsum(np.diff(pairs[order]) > 0)))
            rank[order] = new
            if new[-1] == self.size - 1:
                break
            span *= 2
        self.before = text[order - 1]
        # All pairs of the letter before a suffix and the suffix's rank: a pair's place is the longer suffix's rank.
        self.extended = np.sort(self.before * self.size + np.arange(self.size))

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Numbers for letters; those that no word holds get one that matches nothing."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at, len(self.alphabet)) + 1

    def extend(self, codes: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the suffixes that begin with a letter and then as those in an interval do."""
        return (np.searchsorted(self.extended, codes * self.size + low),
                np.searchsorted(self.extended, codes * self.size + high))


def one_error(index: SuffixRanks, words: Sequence[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the indexed words that end in the last ``exact`` letters of a word and differ by one before them.

    Returns pairs of places in ``words`` and in the index, each pair once.
    """
    points, bounds = _letters(words)
    codes, opens = index.codes(points), bounds[:-1]
    word = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.words + 1)
    for i in range(int(exact.max(initial=0))):
        on = np.flatnonzero(exact > i)
        low[on], high[on] = index.extend(codes[bounds[1:][on] - 1 - i], low[on], high[on])
    left = np.diff(bounds) - exact
    on = high > low
    word, left, low, high = word[on], left[on], low[on], high[on]
    found = []
    while len(word):
        # Letters before the match that agree so far: the word's next one, or none if it is used up.
        following = np.where(left > 0, codes[opens[word] + np.maximum(left, 1) - 1], 0)
        # Leave the next letter out; of equal letters in a row only the first.
        again = (left > 1) & (following == codes[opens[word] + np.maximum(left, 2) - 2])
        without = np.flatnonzero((left > 0) & ~again)
        changed = [(word[without], left[without] - 1, low[without], high[without])]
        # Put another letter before the match, or in place of the next one. A single suffix has one letter before it.
        many = high - low > 1
        some, one = np.flatnonzero(many), np.flatnonzero(~many)
        steps = [(one, index.before[low[one]])] + [(some, code) for code in range(1, len(index.alphabet) + 1)]
        for at, code in steps:
            own = (following[at] != code) & (np.asarray(code) > 0)
            at, code = at[own], code[own] if isinstance(code, np.ndarray) else code
            near, far = index.extend(code, low[at], high[at])
            real = far > near
            at, near, far = at[real], near[real], far[real]
            changed.append((word[at], left[at], near, far))
            instead = left[at] > 0
            changed.append((word[at][instead], left[at][instead] - 1, near[instead], far[instead]))
        found.append(_finish(index, codes, opens, *(np.concatenate(x) for x in zip(*changed, strict=True))))
        on = left > 0
        word, left, following = word[on], left[on], following[on]
        low, high = index.extend(following, low[on], high[on])
        on = high > low
        word, left, low, high = word[on], left[on] - 1, low[on], high[on]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _finish(index: SuffixRanks, codes: np.ndarray, opens: np.ndarray, word: np.ndarray, left: np.ndarray,
            low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match the ``left`` letters before each match exactly, then a mark; returns words and the indexed words."""
    words, others = [], []
    while len(word):
        # The mark has code 0, and its ranks are those of whole words.
        code = np.where(left > 0, codes[opens[word] + np.maximum(left, 1) - 1], 0)
        low, high = index.extend(code, low, high)
        whole = (left == 0) & (high > low)
        words.append(word[whole])
        others.append(low[whole] - 1)
        on = (left > 0) & (high > low)
        word, left, low, high = word[on], left[on] - 1, low[on], high[on]
    return (np.concatenate(words), np.concatenate(others)) if words else (word, word)


class Vocabulary:
    """Words of one task with their counts, indexed for extending matches to one side."""

    def __init__(self, parts: list[pa.RecordBatch], to_right: bool) -> None:
        self.to_right = to_right
        table = pa.Table.from_batches(parts)
        words, counts = table.column("word").to_pylist(), table.column("n").to_numpy()
        order = sorted(range(len(words)), key=[self._turned(word) for word in words].__getitem__)
        self.words, self.counts = [words[i] for i in order], counts[order]
        self.index = SuffixRanks([self._turned(word) for word in self.words])
        #: Places of the words by count, of equal ones by code point; and each word's place in that order.
        self.best = np.array(sorted(range(len(words)), key=lambda i: (-self.counts[i], self.words[i])), np.int64)
        self.standing = np.argsort(self.best)

    def _turned(self, word: str) -> str:
        return word[::-1] if self.to_right else word

    def near(self, searched: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """For each searched word with near ones: how many they are, and the best of them."""
        for at in range(0, searched.num_rows, TOGETHER):
            part = searched.slice(at, TOGETHER).column("word")
            words = part.to_pylist()
            first = np.array([len(word) // 2 for word in words], np.int64)
            last = np.array([len(word) for word in words], np.int64) - first
            own, near = one_error(self.index, [self._turned(word) for word in words], first if self.to_right else last)
            if self.to_right:
                # Those that share the last half too are found from there.
                new = np.array([not self.words[j].endswith(words[i][len(words[i]) // 2:])
                                for i, j in zip(own.tolist(), near.tolist(), strict=True)], bool)
                own, near = own[new], near[new]
            standing = np.full(len(words), len(self.words))
            np.minimum.at(standing, own, self.standing[near])
            some = np.flatnonzero(standing < len(self.words))
            best = self.best[standing[some]]
            yield pa.RecordBatch.from_arrays(
                [part.take(pa.array(some)), pa.array(np.bincount(own, minlength=len(words))[some]),
                 pa.array([self.words[i] for i in best.tolist()], pa.string()), pa.array(self.counts[best])],
                ["word", "n_near", "near", "near_n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index each group's words and search for all that were dealt to it; those to index come first."""
    group, held, vocabulary = None, [], None
    for batch in batches:
        groups, indexed = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("group", "indexed"))
        cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (indexed[1:] != indexed[:-1])) + 1
        for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if at == to:
                continue
            if groups[at] != group:
                if held:
                    vocabulary = Vocabulary(held, held[0].column("to_right")[0].as_py())
                    for part in held:
                        yield from vocabulary.near(part)
                group, held, vocabulary = groups[at], [], None
            part = batch.slice(at, to - at)
            if indexed[at]:
                held.append(part)
                continue
            if held:
                vocabulary = Vocabulary(held, part.column("to_right")[0].as_py())
                for earlier in held:
                    yield from vocabulary.near(earlier)
                held = []
            if vocabulary:
                yield from vocabulary.near(part)
    if held:
        vocabulary = Vocabulary(held, held[0].column("to_right")[0].as_py())
        for part in held:
            yield from vocabulary.near(part)


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """For each of the distinct words (``word``, ``n``) that has near ones: ``word, n_near, near, near_n``.

    ``near`` is the near word with the largest ``n``, of equal ones the first by code point. No word may
    be shorter than ``shortest`` letters.
    """
    spark = words.sparkSession
    ship_package(spark)
    letters = shortest // 2
    keys = F.explode(F.array(
        F.struct(F.lit(False).alias("to_right"), F.expr(f"right(word, {letters})").alias("key")),
        F.struct(F.lit(True).alias("to_right"), F.expr(f"left(word, {letters})").alias("key"))))
    keyed = words.select("word", "n", keys.alias("k")).select("word", "n", "k.*")
    # Beginnings and endings of very many words are indexed in parts; all of their words are searched for in each.
    large = (keyed.groupBy("to_right", "key").agg(F.count("*").alias("size")).where(F.col("size") > PART)
             .select("to_right", "key", F.ceil(F.col("size") / PART).alias("parts")))
    groups = max(1, -(-words.count() // GROUP))
    parts = F.coalesce("parts", F.lit(1))
    shared = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("key"), F.lit(groups)).cast("string")).otherwise(F.col("key"))
    dealt = (keyed.join(large, ["to_right", "key"], "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("word", "n", "to_right", F.xxhash64("to_right", shared, "part", "parts").alias("group"),
                     (F.pmod(F.xxhash64("word"), parts) == F.col("part")).alias("indexed")))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * groups)
    found = (dealt.repartition(tasks, "group").sortWithinPartitions("group", F.desc("indexed"))
             .mapInArrow(_search, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def group_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings back to the frequent word that they differ from by one letter.

    ``words`` has a row for each occurrence of a ``word``. Words of at least ``shortest`` letters that occur
    ``least`` times take part; null ones don't. A word's ``form`` is its near word with the largest count, of
    equal ones the first by code point, if that count is at least ``ratio`` times (2 or more) the word's own.
    Returns ``word, form, root`` (where forms of forms end; the word itself if it has none), ``n``
    (its count), ``n_near`` (how many words are near) and ``form_n``, a row for each word.
    """
    counted = saved(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least), "spelling")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = saved(counted.join(near_words(counted, shortest), "word", "left")
                  .select("word", F.when(is_form, F.col("near")).alias("form"), "n",
                          F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(is_form, F.col("near_n")).alias("form_n")), "spelling")
    # Counts grow from form to form, so chains are short; each round halves them.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(further, "root", "left"), "spelling")
        roots = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further is not null").isEmpty():
            break
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
