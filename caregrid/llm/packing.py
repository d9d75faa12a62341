"""Packing tokenized documents into as few fixed-size sequences as possible.

The plan is made from the number of pieces of each length alone, so it costs the same for a
thousand documents and for a trillion, and no token moves for it:

1. Linear grouping. Pieces above a small share of a sequence are put in order of length and cut
   into groups of equal size; each group counts as being as long as its longest piece.
2. Configurations. For these few lengths, column generation finds how often each way of filling a
   sequence is used.
3. Substitution. The groups' real pieces take the places of their rounded lengths.
4. Best fit. What is left, above all the small pieces, goes into the fullest sequence with room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.tables import saved
from caregrid.llm.tokenizer import text_encoder, tokenizer_definition

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "part int, place long")


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence.

    One row per piece: its document, number, start and length in ids, the CRC-32 of its ids, and its
    place among the pieces of its length that the task ``part`` made. A document's ids end with
    ``end_id``; a null or empty text has that id alone.
    """
    end, definition = int(end_id).to_bytes(4, "little"), tokenizer_definition(tokenizer_file)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = text_encoder(definition), TaskContext.get().partitionId()
        placed = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            texts = batch.column(1).to_pylist()
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                ids += end
                for number, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((doc_id, number, start, length, zlib.crc32(own), part, placed[length]))
                    placed[length] += 1
            if rows:
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "place")
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _fullest(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence, each size any number of times.

    Round k allows k pieces; the sizes are large, so a few rounds reach a full sequence.
    """
    rooms = np.arange(capacity + 1)
    before = rooms[None, :] - sizes[:, None]
    fits, before = before >= 0, np.maximum(before, 0)
    best, picks = np.zeros(capacity + 1), []
    while len(picks) < capacity // int(sizes.min()):
        worth = np.where(fits, best[before] + values[:, None], 0)
        pick = np.argmax(worth, axis=0)
        better = worth[pick, rooms] > best + 1e-12
        if not better.any():
            break
        picks.append(np.where(better, pick, -1))
        best = np.where(better, worth[pick, rooms], best)
    uses, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            uses[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return float(best[capacity]), uses


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use each way of filling sequences with few ascending sizes (column generation).

    Starts from sequences of a single size and swaps in the way of filling that is worth most at
    the current prices, until none is worth more than a sequence.
    """
    ways = np.diag(np.floor(capacity / sizes).astype(float))
    times = demand / np.diag(ways)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(ways.T, np.ones(len(sizes)))
        worth, way = _fullest(prices, sizes, capacity)
        if worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(ways, way)
        ratio = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        times = times - ratio[out] * change
        times[out], ways[:, out] = ratio[out], way
    return [(ways[:, i].astype(int), max(0.0, float(times[i]))) for i in range(len(sizes))]


class _Sequences:
    """Runs of sequences that hold pieces of the same lengths, found by the room they have left.

    A run is (first sequence, how many, [(length, first place)]): its n-th sequence holds, for each
    entry, the piece of that length at that place plus n.
    """

    def __init__(self, capacity: int):
        self.capacity, self.next = capacity, 0
        self.runs: dict[int, list[tuple[int, int, list[tuple[int, int]]]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.taken: dict[int, int] = defaultdict(int)

    def keep(self, room: int, run: tuple[int, int, list[tuple[int, int]]]) -> None:
        if not self.runs[room]:
            insort(self.rooms, room)
        self.runs[room].append(run)

    def open(self, count: int) -> tuple[int, int, list[tuple[int, int]]]:
        self.next += count
        return self.next - count, count, []

    def fill(self, run: tuple[int, int, list[tuple[int, int]]], room: int, length: int, each: int) -> None:
        """Give every sequence of a run ``each`` more pieces of a length."""
        first, count, held = run
        at = self.taken[length]
        self.taken[length] += each * count
        self.keep(room - each * length, (first, count, held + [(length, at + i * count) for i in range(each)]))

    def best_fit(self, length: int, pieces: int) -> None:
        """Put pieces of one length where they leave the least room, opening sequences as needed."""
        while pieces:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                room, run = self.capacity, self.open(-(-pieces // (self.capacity // length)))
            else:
                room = self.rooms[at]
                run = self.runs[room].pop()
                if not self.runs[room]:
                    self.rooms.pop(at)
            each = min(room // length, pieces)
            count = min(run[1], pieces // each)
            if count < run[1]:
                rest = (run[0] + count, run[1] - count, [(size, place + count) for size, place in run[2]])
                self.keep(room, rest)
            self.fill((run[0], count, run[2]), room, length, each)
            pieces -= each * count

    def ranges(self) -> list[tuple[int, int, int, int, int]]:
        found = []
        for runs in self.runs.values():
            for first, count, held in runs:
                offset = 0
                for length, place in held:
                    found.append((length, place, place + count, first, offset))
                    offset += length
        return found


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 64,
                   smalls: tuple[float, ...] = (0.5, 0.34, 0.25)) -> list[tuple[int, int, int, int, int]]:
    """Plan where the pieces of every length go, from how many there are.

    Pieces up to the share ``smalls`` of a sequence count as small. Where there are plenty of them a
    high share packs tightest, where there are few a low one; the shares are tried in turn until
    one needs no more sequences than the ids do, else the best is taken.

    Returns (length, from place, to place, sequence of the first, offset in the sequence) ranges.
    Their number depends on the lengths that occur, not on how many pieces there are.
    """
    least = -(-sum(length * count for length, count in counts.items()) // capacity)
    best = None
    for small in smalls:
        sequences = _plan(counts, capacity, groups, small)
        if best is None or sequences.next < best.next:
            best = sequences
        if best.next == least:
            break
    return best.ranges()


def _plan(counts: dict[int, int], capacity: int, groups: int, small: float) -> _Sequences:
    sequences = _Sequences(capacity)
    left = {length: count for length, count in counts.items() if count > 0}
    large = sorted((length for length in left if small * capacity < length < capacity), reverse=True)
    total = sum(left[length] for length in large)
    if total:
        # The rounded length of each group and its real pieces, the longest first.
        members: list[list[list[int]]] = [[]]
        each, room = -(-total // groups), -(-total // groups)
        for length in large:
            count = left[length]
            while count:
                if not room:
                    members.append([])
                    room = each
                part = min(count, room)
                members[-1].append([length, part])
                count, room = count - part, room - part
        merged: dict[int, list[list[int]]] = {}
        for group in members:
            merged.setdefault(group[0][0], []).extend(group)
        sizes = np.array(sorted(merged))
        real = [merged[int(size)] for size in sizes]
        demand = np.array([sum(count for _, count in group) for group in real], float)
        for way, times in sorted(configurations(sizes, demand, capacity), key=lambda x: -x[1]):
            slots = [i for i in np.flatnonzero(way)[::-1] for _ in range(way[i])]
            times = int(times + 1e-6)
            while times and slots:
                # As many sequences as the next real lengths of all slots last for.
                held: dict[int, int] = defaultdict(int)
                for i in slots:
                    held[i] += 1
                if any(not real[i] for i in held):
                    break
                run = min(times, *(real[i][0][1] // n for i, n in held.items()))
                if not run:
                    # Too few of one length for a whole sequence: best fit takes these few.
                    for i, n in held.items():
                        if real[i][0][1] < n:
                            real[i].pop(0)
                    continue
                opened, room_left = sequences.open(run), capacity
                for i, n in held.items():
                    length = real[i][0][0]
                    at = sequences.taken[length]
                    sequences.taken[length] += n * run
                    opened[2].extend((length, at + j * run) for j in range(n))
                    room_left -= n * length
                    left[length] -= n * run
                    real[i][0][1] -= n * run
                    if not real[i][0][1]:
                        real[i].pop(0)
                sequences.keep(room_left, opened)
                times -= run
    for length in sorted(left, reverse=True):
        sequences.best_fit(length, left[length])
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents longer than a sequence are cut. Null and empty texts take one id; repeated rows are
    packed as often as they occur; other columns are ignored; no documents give no rows.
    """
    spark = docs.sparkSession
    pieces = saved(document_pieces(docs, tokenizer_file, capacity, end_id), "packing")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # One number per length: at most `capacity` rows, whatever the corpus.
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges = spark.createDataFrame(plan_sequences(counts, capacity),
                                   "length long, from_place long, to_place long, first_sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(offsets, ["length", "part"]).withColumn("place", F.col("place") + F.col("before"))
    return (placed.join(F.broadcast(ranges), "length")
            .where((F.col("place") >= F.col("from_place")) & (F.col("place") < F.col("to_place")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("place") - F.col("from_place")).alias("sequence_id"), "offset"))
