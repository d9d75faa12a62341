"""A class-based bigram language model, learned from a whole corpus.

A word's probability is that of its class after the class before, times that of the word within its
class. Exchange clustering finds the classes: it moves words between them as long as the corpus becomes
more likely. A first round on a table of fixed size moves the most frequent words by themselves and all others
by their endings. Then all frequent words move by themselves, sweep by sweep, and in a last sweep every
other word does. Each sweep reads the texts once and counts the classes around each word.

Counts and classes of frequent words go to every task; there are at most two million by definition.
The words beyond meet theirs in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.llm.tables import saved
from caregrid.llm.words import in_slices, number_words, tally
from caregrid.session import ship_package

#: Words that move by themselves in the first round (the text's end among them), groups of endings, and classes.
OWN, ENDINGS, CLASSES = 256, 256, 32
#: A word is frequent from this share of all tokens.
FREQUENT = 2.0**-21
#: Sweeps over all words end when one makes a token less than this much more likely (natural logarithm).
LEAST_GAIN = 0.002
#: The number of the token that ends every text.
END = np.int64(1)
#: Stands for pairs of classes in a table of words.
PAIRS = np.int64(2)
#: Keys of a word's neighbours: classes of those before, then of those after, then the word itself.
KEYS = 2 * CLASSES + 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts, each text's end included; their endings' groups; the texts' bounds."""
    words, bounds, endings = number_words(texts, lower=True, endings=True)
    bounds = bounds + np.arange(len(bounds))
    tokens, groups = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int32)
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = words.view(np.int64)
    groups[inside] = (endings >> np.uint64(32)).astype(np.int64) % ENDINGS
    return tokens, groups, bounds


def count_words(texts: DataFrame) -> DataFrame:
    """How often every distinct token occurs in ``text``: ``word, ending, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, endings, counts = (np.concatenate(column) for column in zip(*held, strict=True))
            words, counts, first = tally(words, counts)
            return words, endings[first], counts

        for batch in in_slices(batches, "text", 4_000_000):
            tokens, endings, _ = _tokens(batch.column("text"))
            words, counts, first = tally(tokens, np.ones(len(tokens), np.int64))
            held.append((words, endings[first], counts))
            if sum(len(words) for words, _, _ in held) > 1_000_000:
                held = [merged()]
                if len(held[0][0]) > 600_000:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in held[0]], ["word", "ending", "n"])
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in merged()], ["word", "ending", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Units:
    """The unit by which a token moves: its own, or that of its ending. Those of endings come last, from ``least`` on at least."""

    own: np.ndarray
    least: int = 0

    def of(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, tokens), len(self.own) - 1)
        return np.where(self.own[at] == tokens, at, max(len(self.own), self.least) + endings)


def count_pairs(texts: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one; texts begin after an end."""
    size = OWN + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        end = int(units.of(np.array([END]), np.array([0]))[0])
        for batch in in_slices(batches, "text", 4_000_000):
            tokens, endings, _ = _tokens(batch.column("text"))
            own = units.of(tokens, endings)
            pairs += np.bincount(np.concatenate(([end], own[:-1])) * size + own, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    found = (texts.select(F.col("text").cast("string")).mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(size * size)
    pairs[found["pair"]] = found["n"]
    return pairs.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """Assign units to classes by exchange: each in turn goes where it makes the pairs most likely.

    ``pairs`` counts how often a unit (row) is followed by another (column). Ends when no unit moves,
    or after ``sweeps`` passes over all of them.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    total = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    label = np.empty(len(pairs), np.int64)
    label[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    table, after, before = member.T @ pairs @ member, pairs @ member, pairs.T @ member
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = False
        for unit in order[total[order] > 0]:
            own, self_pairs = label[unit], pairs[unit, unit]
            right, left = after[unit].copy(), before[unit].copy()
            right[own] -= self_pairs
            left[own] -= self_pairs
            # Take the unit out, then see what it adds to the likelihood in each class.
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= self_pairs
            rows, columns = f(table + right), f(table.T + left)
            rows[diagonal, diagonal] = f(table[diagonal, diagonal] + right + left + self_pairs)
            columns[diagonal, diagonal] = f(table[diagonal, diagonal])
            gain = (rows - f(table)).sum(axis=1) + (columns - f(table.T)).sum(axis=1)
            first, second = table.sum(axis=1), table.sum(axis=0)
            gain -= f(first + right.sum() + self_pairs) - f(first) + f(second + left.sum() + self_pairs) - f(second)
            # Rows and columns of other classes also change by the unit's pairs with them, alike in all classes.
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[own] + 1e-6 else own
            table[best] += right
            table[:, best] += left
            table[best, best] += self_pairs
            if best != own:
                moved, label[unit] = True, best
                for counts, seen in ((after, pairs[:, unit]), (before, pairs[unit])):
                    counts[:, own] -= seen
                    counts[:, best] += seen
        if not moved:
            break
    return label


def _is_frequent(tokens: int) -> Column:
    """Whether a row of word counts goes to every task. The end of a text always does."""
    return (F.col("n") >= tokens * FREQUENT) | (F.col("word") == int(END))


def _find(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token is among sorted words, and whether it is there."""
    at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
    return at, words[at] == tokens if len(words) else np.zeros(len(tokens), bool)


def _saved(df: DataFrame) -> DataFrame:
    """Save a table and drop the shuffle files that it took, so that disk use doesn't add up over the sweeps."""
    return saved(df, "classlm", drop_shuffles=True)


def _sum_rows(batches: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sum the counts (last column) of rows that are equal in a key (first column), and pass them on in portions."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        columns = [np.concatenate(column) for column in zip(*held, strict=True)]
        keys, counts, first = tally(columns[0], columns[-1])
        return keys, *(column[first] for column in columns[1:-1]), counts

    for rows in batches:
        held.append(rows)
        if sum(len(x[0]) for x in held) > 1_000_000:
            held = [merged()]
            if len(held[0][0]) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names)
                held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], names)


def write_units(texts: DataFrame, units: Units) -> DataFrame:
    """The units of all tokens in reading order, each row (``units``) those of many texts, so that sweeps read no words."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = units.of(np.array([END]), np.array([0]))
        for batch in in_slices(batches, "text", 4_000_000):
            tokens, endings, _ = _tokens(batch.column("text"))
            own = np.concatenate((first, units.of(tokens, endings))).astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary())], ["units"])

    return texts.select(F.col("text").cast("string")).mapInArrow(write, "units binary")


def _tallied(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys below ``size`` and how often each occurs."""
    if size > 8 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys, minlength=size)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


def count_unit_neighbours(written: DataFrame, classes: np.ndarray) -> DataFrame:
    """How often each unit has neighbours of each class: ``unit, around`` (see :func:`best_classes` for the keys)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for units in batch.column("units"):
                    own = np.frombuffer(units.as_buffer(), "<i4").astype(np.int64)
                    left, right, label = own[:-1], own[1:], classes[own]
                    other = left != right
                    keys = np.concatenate((right * KEYS + np.where(other, label[:-1], 2 * CLASSES),
                                           (left * KEYS + CLASSES + label[1:])[other]))
                    yield _tallied(keys, len(classes) * KEYS)
        yield from _sum_rows(rows(), ["key", "n"])

    return (written.mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n"))
            .groupBy(F.floor(F.col("key") / KEYS).alias("unit"))
            .agg(F.collect_list(F.struct((F.col("key") % KEYS).alias("key"), "n")).alias("around")))


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(table: np.ndarray, own: np.ndarray, word: np.ndarray, key: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class in which each word makes the pairs most likely while all others stay.

    ``table`` counts the pairs of classes and ``own`` holds the words' classes; a word has ``n`` neighbours of a ``key``.
    """
    f, size, rows = _x_log_x, len(table), np.arange(len(own))
    seen = np.zeros((len(own), 2 * size + 1))
    np.add.at(seen, (word, key), n)
    before, after, itself = seen[:, :size], seen[:, size:-1], seen[:, -1]
    mine = np.arange(size) == own[:, None]
    gain = np.zeros((len(own), size))
    for counts, others, pairs in ((before, after, table), (after, before, table.T)):
        i, k = np.nonzero(counts)
        times = counts[i, k][:, None]
        # The pairs of class k with each class once the word is taken out of its own.
        rest = pairs[k] - np.where((k == own[i])[:, None], others[i], 0) - np.where(mine[i], times, 0)
        more = f(rest + times) - f(rest)
        more[np.arange(len(k)), k] = 0
        ends = np.flatnonzero(np.diff(i, prepend=-1))
        if len(i):
            gain[i[ends]] += np.add.reduceat(more, ends)
    both = before + after + itself[:, None]
    rest = np.diagonal(table) - np.where(mine, both, 0)
    gain += f(rest + both) - f(rest)
    for counts, sums in ((after, table.sum(axis=1)), (before, table.sum(axis=0))):
        times = (counts.sum(axis=1) + itself)[:, None]
        rest = sums - np.where(mine, times, 0)
        gain -= f(rest + times) - f(rest)
    best = gain.argmax(axis=1)
    return np.where(gain[rows, best] > gain[rows, own] + 1e-6, best, own)


def _moved(batch: pa.RecordBatch, table: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The best class for each row by its neighbours ``around``."""
    near = batch.column("around").flatten()
    word = np.repeat(np.arange(batch.num_rows), batch.column("around").value_lengths().to_numpy())
    return best_classes(table, own, word, near.field("key").to_numpy() % KEYS, near.field("n").to_numpy())


def exchange_units(texts: DataFrame, units: Units, classes: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Move frequent words and groups of endings to their best classes, sweep by sweep.

    All move at once. The last sweep counts only if it made the pairs more likely. Returns the classes
    by unit, and how often one class follows another.
    """
    written, kept, likely = _saved(write_units(texts, units)), None, -np.inf
    while True:
        around = _saved(count_unit_neighbours(written, classes))
        # Every pair of tokens is in the second one's neighbours.
        found = around.select("unit", F.inline("around")).where((F.col("key") < CLASSES) | (F.col("key") == 2 * CLASSES))

        def classed(batches: Iterator[pa.RecordBatch], classes: np.ndarray = classes) -> Iterator[pa.RecordBatch]:
            pairs = np.zeros(CLASSES * CLASSES, np.int64)
            for batch in batches:
                own, key = classes[batch.column("unit").to_numpy()], batch.column("key").to_numpy()
                np.add.at(pairs, np.where(key < CLASSES, key, own) * CLASSES + own, batch.column("n").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], ["pair", "n"])

        counted = found.mapInArrow(classed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
        table = np.zeros(CLASSES * CLASSES)
        table[counted["pair"]] = counted["n"]
        table = table.reshape(CLASSES, CLASSES)
        now = _x_log_x(table).sum() - _x_log_x(table.sum(axis=0)).sum() - _x_log_x(table.sum(axis=1)).sum()
        before, likely = likely, max(now, likely)
        if kept is None or now > before:
            kept = classes, table
        if now - before < LEAST_GAIN * max(tokens, 1) or not tokens:
            return kept

        def move(batches: Iterator[pa.RecordBatch], table: np.ndarray = table, classes: np.ndarray = classes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit = batch.column("unit")
                best = _moved(batch, table, classes[unit.to_numpy()])
                yield pa.RecordBatch.from_arrays([unit, pa.array(best.astype(np.int32))], ["unit", "class"])

        # As many rows as there are units, of which two million are frequent words at most.
        moved = around.mapInArrow(move, "unit long, class int").toPandas()
        classes = classes.copy()
        classes[moved["unit"]] = moved["class"]


def place_words(texts: DataFrame, units: Units, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """Every word with its class: ``word, ending, n, class, around``.

    Frequent words keep theirs; each other word goes where it makes the pairs most likely. Keys from ``KEYS`` on stand
    for neighbours that aren't frequent, by the classes of their endings. The row of ``PAIRS`` has how often frequent words
    of one class follow those of another.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 4_000_000):
            tokens, endings, _ = _tokens(batch.column("text"))
            tokens, endings = np.concatenate(([END], tokens)), np.concatenate(([0], endings))
            unit = units.of(tokens, endings)
            label, rare = classes[unit], unit >= len(units.own)
            both = ~rare[:-1] & ~rare[1:]
            pairs, times = _tallied((label[:-1] * CLASSES + label[1:])[both], CLASSES * CLASSES)
            # How often frequent words occur; the first end is no token of these texts.
            often = unit[1:][~rare[1:]]
            known, seen = _tallied(often, len(units.own))
            ending = np.zeros(len(units.own), np.int64)
            ending[often] = endings[1:][~rare[1:]]
            # What stands around each other word.
            words, first, own = np.unique(tokens[rare], return_index=True, return_inverse=True)
            place = np.zeros(len(tokens), np.int64)
            place[rare] = own
            other, near = tokens[:-1] != tokens[1:], label + np.where(rare, KEYS, 0)
            keys = np.concatenate(((place[1:] * 2 * KEYS + np.where(other, near[:-1], 2 * CLASSES))[rare[1:]],
                                   (place[:-1] * 2 * KEYS + CLASSES + near[1:])[rare[:-1] & other]))
            keys, n = _tallied(keys, len(words) * 2 * KEYS)
            at = keys // (2 * KEYS)
            columns = [np.concatenate(x) for x in (
                (np.full(len(pairs), PAIRS), units.own[known], words[at]),
                (np.zeros(len(pairs), np.int64), ending[known], endings[rare][first[at]]),
                (pairs, np.full(len(known), -1), keys % (2 * KEYS)), (times, seen, n))]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(kind)) for x, kind in zip(columns, (np.int64, np.int32, np.int32, np.int64), strict=True)],
                                             ["word", "ending", "key", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = units.of(batch.column("word").to_numpy(), batch.column("ending").to_numpy())
            own = classes[unit]
            best = np.where(unit < len(units.own), own, _moved(batch, table, own))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.astype(np.int32))], [*batch.schema.names, "class"])

    comes_second = (F.col("key") % KEYS < CLASSES) | (F.col("key") == 2 * CLASSES)
    words = (texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending int, key int, n long")
             .groupBy("word", "ending", "key").agg(F.sum("n").alias("n"))
             .groupBy("word", "ending").agg(F.sum(F.when(comes_second, F.col("n"))).alias("n"), F.collect_list(F.struct("key", "n")).alias("around")))
    kind = "array<struct<key:int,n:bigint>>"
    return words.mapInArrow(place, f"word long, ending int, n long, around {kind}, class int")


def class_pairs(words: DataFrame) -> np.ndarray:
    """How often each class follows each other one, from the neighbours of placed words.

    Pairs with a frequent word are counted with the final classes of both. Of two words that aren't frequent, the second
    counts by its ending.
    """
    own = F.when(F.col("word") == int(PAIRS), -1).otherwise(F.col("class"))
    rows = (words.select(own.alias("own"), F.inline("around")).where("key >= 0").groupBy("own", "key")
            .agg(F.sum("n").alias("n")).toPandas())
    own, key, n = (rows[name].to_numpy(np.int64) for name in ("own", "key", "n"))
    table = np.zeros((CLASSES, CLASSES))
    known = own < 0
    np.add.at(table, (key[known] // CLASSES, key[known] % CLASSES), n[known])
    own, rare, key, n = own[~known], key[~known] >= KEYS, key[~known] % KEYS, n[~known]
    for chosen, left, right in ((key == 2 * CLASSES, own, own), ((key < CLASSES) & ~rare, key, own),
                                ((key >= CLASSES) & (key < 2 * CLASSES), own, key - CLASSES)):
        np.add.at(table, (left[chosen], right[chosen]), n[chosen])
    return table


@dataclass
class ClassModel:
    """A learned model. ``counts`` holds every training token and its class; the rest is of fixed size."""

    counts: DataFrame
    tokens: int
    types: int
    guesses: np.ndarray       # by group of endings: the class of words never seen
    transitions: np.ndarray   # log10 probability of a class (column) after another (row)
    mass: np.ndarray          # by class: log10 of its tokens
    discount: np.ndarray      # by class: taken off each word's count for words never seen
    unseen: np.ndarray        # by class: log10 of what the discounts add up to


def learn_classes(texts: DataFrame) -> ClassModel:
    """Learn word counts, classes and their transitions from all of ``text``; null texts are empty."""
    ship_package(texts.sparkSession)
    counts = _saved(count_words(texts))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("types")).first()
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(OWN - 1).select("word").collect()
    units = Units(np.sort(np.array([int(END), *[row.word for row in top]], np.int64)), OWN)
    first = exchange_classes(count_pairs(texts, units))

    frequent = counts.where(_is_frequent(sums.n)).select("word", "ending").toPandas().sort_values("word")
    every = Units(frequent["word"].to_numpy(np.int64) if len(frequent) else np.array([END]))
    endings = frequent["ending"].to_numpy(np.int64) if len(frequent) else np.array([0])
    # Words begin where the first round put them, or their endings.
    start = np.concatenate((first[units.of(every.own, endings)], first[OWN:]))
    classes, table = exchange_units(texts, every, start, sums.n)
    placed = _saved(place_words(texts, every, classes, table))
    table, labels = class_pairs(placed), placed.where(F.col("word") != int(PAIRS))

    share = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * CLASSES)
    transitions = np.log10((table + 8 * share) / (table.sum(axis=1, keepdims=True) + 8))

    # One row per class and group of endings.
    groups = (labels.groupBy("class", "ending")
              .agg(F.sum("n").alias("n"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once"),
                   F.count_if(F.col("n") == 2).alias("twice")).toPandas())
    found = np.zeros((CLASSES, 4))
    np.add.at(found, groups["class"].to_numpy(np.int64), groups[["n", "types", "once", "twice"]].to_numpy(float))
    n, types, once, twice = found.T
    # A new word is most like those of its ending that were seen once.
    guesses = classes[len(every.own):].copy()
    likest = groups[groups["once"] > 0].sort_values(["once", "class"]).drop_duplicates("ending", keep="last")
    guesses[likest["ending"].to_numpy(np.int64)] = likest["class"]
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
    empty = n == 0
    return ClassModel(labels, sums.n, sums.types, guesses, transitions, np.where(empty, 0, np.log10(np.maximum(n, 1))),
                      discount, np.where(empty, 0, np.log10(np.where(empty, 1, discount * types))))


def score_texts(docs: DataFrame, model: ClassModel, *keep: Column | str) -> DataFrame:
    """Score every text of ``docs``, read as a whole: the ``keep`` columns and

    ``n_tokens``, its words and its end; ``n_known``, those seen in training; ``base_score``, the
    log10 probability under single words with one added to each count; ``score``, that under the
    classes. All words that were never seen count as one word, in each class for the latter. Null and empty texts have
    only their end. Repeated rows are scored alike.
    """
    frequent = model.counts.where(_is_frequent(model.tokens)).select("word", "n", "class").toPandas().sort_values("word")
    words, seen, classes = (frequent[name].to_numpy(np.int64) for name in ("word", "n", "class"))
    if not len(words):
        # Without training texts there is still the end of a text, which was never seen either.
        words, seen, classes = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    guesses, transitions, mass, discount = model.guesses, model.transitions, model.mass, model.discount
    text = "_text_to_score"
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("text").cast("string").alias(text))
    rare_type = pa.struct([("place", pa.int32()), ("word", pa.int64()), ("guess", pa.int32()), ("before", pa.int32()), ("after", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        end = int(classes[_find(words, np.array([END]))[0][0]])
        for batch in in_slices(batches, text, 4_000_000):
            tokens, endings, bounds = _tokens(batch.column(text))
            at, known = _find(words, tokens)
            # The class of a rare word is found later, and so are the transitions to it and from it.
            own = np.where(known, classes[at], -1)
            before, after = np.concatenate(([end], own[:-1])), np.append(own[1:], end)
            value = np.where(known, np.log10(np.maximum(seen[at], 1) - discount[own]) - mass[own], 0)
            value += np.where(known & (before >= 0), transitions[before, own], 0)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in ((known & (seen[at] > 0)).astype(np.int64), np.where(known, np.log10(seen[at] + 1), 0), value)]
            rare = np.flatnonzero(~known)
            items = pa.StructArray.from_arrays(
                [pa.array(x[rare].astype(kind)) for x, kind in ((np.arange(len(tokens)), np.int32), (tokens, np.int64), (guesses[endings], np.int32),
                                                                (before, np.int32), (after, np.int32))], fields=list(rare_type))
            cuts = np.concatenate(([0], np.cumsum(~known)))[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number + np.arange(batch.num_rows)), pa.array(np.diff(bounds)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), items)],
                ["kept", "row", "n_tokens", "n_known", "base", "value", "rare"])
            number += batch.num_rows

    rare_row = (T.StructType().add("place", "integer").add("word", "long").add("guess", "integer")
                .add("before", "integer").add("after", "integer"))
    schema = (rows.drop(text).schema.add("row", "long").add("n_tokens", "long").add("n_known", "long")
              .add("base", "double").add("value", "double").add("rare", T.ArrayType(rare_row)))
    scored = saved(rows.mapInArrow(score, schema), "classlm")

    def of(values: np.ndarray, at: Column) -> Column:
        return F.element_at(F.lit(values.ravel().tolist()), at + 1)

    rare = model.counts.where(~_is_frequent(model.tokens)).select("word", "n", "class")
    own, previous = F.col("own"), F.when(F.col("before") >= 0, F.col("before")).otherwise(F.lag("own").over(Window.partitionBy("row").orderBy("place")))
    more = (scored.select("row", F.inline("rare")).join(rare.hint("merge"), "word", "left")
            .select("row", "place", "n", "before", "after", F.coalesce("class", "guess").alias("own"))
            .withColumn("before", previous)
            .withColumn("value", of(transitions, F.col("before") * CLASSES + own) - of(mass, own)
                        + F.coalesce(F.log10(F.col("n") - of(discount, own)), of(model.unseen, own))
                        + F.when(F.col("after") >= 0, of(transitions, own * CLASSES + F.col("after"))).otherwise(0.0))
            .groupBy("row").agg(F.count("n").alias("more_known"), F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("more_base"),
                                F.sum("value").alias("more_value")))
    each = float(np.log10(model.tokens + model.types + 1))
    return scored.join(more, "row", "left").select(
        "kept.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("value") + F.coalesce("more_value", F.lit(0.0))).alias("score"))
