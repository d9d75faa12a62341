"""Packed token-id matrices for training: best-fit-decreasing packing inside each task.

Every task tokenizes the documents that it reads, packs them and writes whole matrices, so no text
or token is shuffled. A matrix carries what a trainer needs to keep documents apart: the cumulative
lengths of its segments and position numbers that begin anew with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.tokenizer import text_encoder, tokenizer_definition
from caregrid.llm.words import in_slices
from caregrid.session import ship_package

MATRICES = ("matrix_id long, n_rows int, n_columns int, token_ids binary, position_ids binary, "
            "cu_seqlens array<int>, doc_ids array<long>, starts array<long>")


class RoomTree:
    """Open sequences by the room they have left, in a segment tree over all possible rooms.

    Each node counts the sequences below it, so the least room that takes a piece is found in
    log(capacity) steps, however many sequences are open.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room for ``length``, and that room."""
        node = length + self.size
        if not self.counts[node]:
            # Up to the first subtree on the right that holds a sequence, then down its left side.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return self.sequences[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put pieces into sequences, the longest first, each where it leaves the least room."""
    tree, packed = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            packed.append([])
            found = len(packed) - 1, capacity
        sequence, room = found
        packed[sequence].append(piece)
        if room > length:
            tree.put(room - length, sequence)
    return packed


def token_matrices(docs: DataFrame, tokenizer_file: str, n_columns: int = 2048, n_rows: int = 64,
                   end_id: int = 0, pad_id: int = 0, window: int = 4_000_000) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``) into matrices of token ids.

    A matrix has up to ``n_rows`` rows of ``n_columns`` ids, little-endian and row by row: 16 bits
    wide where the tokenizer's ids fit, else 32. ``position_ids`` has the same shape and width and
    restarts at 0 with each segment. ``cu_seqlens`` holds the segments' bounds in the flattened
    matrix; ``doc_ids`` and ``starts`` say for each segment which document it is from and how many
    of its ids come before. Padding at a row's end is a segment whose document is null and whose start is -1.

    Each document's ids end with ``end_id``. Only documents longer than a row are cut, and nothing
    is dropped: :func:`documents_of` gives back all ids. Null and empty texts take one id, repeated
    rows are packed as often as they occur, and no documents give no matrices. A task packs about
    ``window`` ids at a time.
    """
    ship_package(docs.sparkSession)
    end, definition = int(end_id).to_bytes(4, "little"), tokenizer_definition(tokenizer_file)

    def matrices(pieces: list[tuple[int | None, int, np.ndarray]], width: str) -> Iterator[tuple]:
        sequences = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), n_columns)
        for at in range(0, len(sequences), n_rows):
            rows = sequences[at:at + n_rows]
            ids = np.full((len(rows), n_columns), pad_id, width)
            positions = np.zeros((len(rows), n_columns), width)
            bounds, doc_ids, starts = [0], [], []
            for row, sequence in enumerate(rows):
                column = 0
                for doc_id, start, own in [pieces[piece] for piece in sequence]:
                    ids[row, column:column + len(own)] = own
                    positions[row, column:column + len(own)] = np.arange(len(own))
                    column += len(own)
                    bounds.append(row * n_columns + column)
                    doc_ids.append(doc_id)
                    starts.append(start)
                if column < n_columns:
                    positions[row, column:] = np.arange(n_columns - column)
                    bounds.append((row + 1) * n_columns)
                    doc_ids.append(None)
                    starts.append(-1)
            yield len(rows), n_columns, ids.tobytes(), positions.tobytes(), bounds, doc_ids, starts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        wide = max(encode.tokenizer.get_vocab_size(), end_id, pad_id, n_columns) > 1 << 16
        width, kinds = "<u4" if wide else "<u2", pa.schema([
            ("matrix_id", pa.int64()), ("n_rows", pa.int32()), ("n_columns", pa.int32()),
            ("token_ids", pa.binary()), ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
            ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))])
        number, pieces, held = TaskContext.get().partitionId() << 33, [], 0

        def written() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for matrix in matrices(pieces, width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip((number, *matrix), kinds.types, strict=True)],
                    schema=kinds)
                number += 1

        for batch in in_slices(batches, "text"):
            for doc_id, raw in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                ids = np.frombuffer(raw + end, "<u4").astype(width)
                pieces += [(doc_id, start, ids[start:start + n_columns]) for start in range(0, len(ids), n_columns)]
                held += len(ids)
                if held >= window:
                    yield from written()
                    pieces, held = [], 0
        yield from written()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, MATRICES)


def documents_of(matrices: DataFrame) -> DataFrame:
    """The segments of packed matrices: ``doc_id, start, ids``, without the padding."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["token_ids"], f"<u{len(row['token_ids']) // (row['n_rows'] * row['n_columns'])}")
                cut = [(doc_id, start, ids[a:b].tolist()) for a, b, doc_id, start in
                       zip(row["cu_seqlens"], row["cu_seqlens"][1:], row["doc_ids"], row["starts"], strict=False)
                       if start >= 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in cut], pa.int64()), pa.array([x[1] for x in cut], pa.int64()),
                     pa.array([x[2] for x in cut], pa.list_(pa.int32()))], ["doc_id", "start", "ids"])

    return matrices.mapInArrow(segments, "doc_id long, start long, ids array<int>")
