"""Near duplicates by the Jaccard similarity of word n-grams, with Bayesian pruning.

1. Every text becomes the set of its n-grams and their MinHash values; texts with equal sets are one.
2. Sets that agree on all MinHash values of a band are compared value by value. A pair is dropped as
   soon as the chance that it reaches the threshold, given the matches so far, falls below a tolerance.
3. The pairs that remain connect sets into clusters. Within each, the exact similarity decides.

Large buckets and clusters are split into parts, and every two parts meet in a task of their own.
Tasks return a row for each set, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.graph import linked_groups
from caregrid.llm.tables import saved, whole_groups
from caregrid.llm.words import in_slices, mix, number_words

#: MinHash values of a set, and how they are dealt to bands: two sets of similarity 0.8 agree on no
#: band with a chance of 0.00005, and less the more similar they are.
HASHES, BANDS, ROWS = 128, 25, 5
#: Sets of a bucket or cluster that one task compares with as many others.
PART = 1024
_ODD, _ADD = np.random.default_rng(7).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32)
_ODD |= np.uint32(1)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as sorted 64-bit numbers, and the bounds of each text.

    A text with fewer than ``n`` words has one, made of all its words; one without words has none.
    """
    words, bounds, _ = number_words(texts)
    sizes = np.diff(bounds)
    grams = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    ends = np.cumsum(grams)
    text = np.repeat(np.arange(len(sizes)), grams)
    at = bounds[:-1][text] + np.arange(len(text)) - (ends - grams)[text]
    left = np.minimum(bounds[1:][text] - at, n)
    words = np.concatenate((words, np.zeros(n, np.uint64)))
    numbers = left.astype(np.uint64)
    for i in range(n):
        numbers = mix(numbers ^ np.where(i < left, words[at + i], np.uint64(0)))
    order = np.lexsort((numbers, text))
    numbers, text = numbers[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (numbers[1:] != numbers[:-1]) | (text[1:] != text[:-1])
    return numbers[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def minhashes(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values for each of several sets, none of them empty."""
    short = (numbers >> np.uint64(32)).astype(np.uint32)
    values = np.empty((len(bounds) - 1, HASHES), np.uint32)
    for i in range(HASHES):
        values[:, i] = np.minimum.reduceat(short * _ODD[i] + _ADD[i], bounds[:-1])
    return values


def least_matches(threshold: float, tolerance: float, step: int = 32) -> list[tuple[int, int]]:
    """After every ``step`` values: the least matches with which a pair goes on.

    With every similarity equally likely beforehand, m matches among n values leave a chance of
    P(Binomial(n + 1, threshold) <= m) that the similarity reaches the threshold.
    """
    found = []
    for n in range(step, HASHES + 1, step):
        chance, m = 0.0, 0
        while m <= n:
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
            m += 1
        found.append((n, m))
    return found


def _connect(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label rows by the first row that they are connected to; ``linked`` filters rows for one row."""
    label, rest = np.arange(size), np.arange(size)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            near = linked(queue.pop(), rest)
            label[rest[near]] = first
            queue += rest[near].tolist()
            rest = rest[~near]
    return label


def _in_parts(members: DataFrame, key: str) -> DataFrame:
    """Send each row of a group to the tasks where its part meets the others: ``low``, ``high``.

    A group of at most ``PART`` rows has one part. Of n parts, each row goes to n tasks.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / PART)
    own, other = F.pmod(F.xxhash64("node"), parts).cast("int"), F.col("other")
    return (members.join(sizes, key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
            .withColumn("low", F.least("own", other)).withColumn("high", F.greatest("own", other))
            .drop("members", "other"))


def _by_group(rows: DataFrame, key: str, work: Callable, schema: str) -> DataFrame:
    keys = [key, "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(work, schema)


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose word n-grams have a Jaccard similarity of ``threshold``.

    One row per document: ``doc_id``; ``text_hash``; ``class_key``, which documents share that links
    connect (null for a text without words); ``class_id``, the smallest doc_id among them; ``links``, the other documents that reach the threshold
    with it; ``copies`` of its set of n-grams. Whole texts count, in any length. A text without
    words has no link and is its own class; repeated rows are copies of one another; other columns
    are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 4_000_000):
            numbers, bounds = ngram_sets(batch.column("text"), n)
            full = np.flatnonzero(np.diff(bounds))
            keys, values = np.zeros(batch.num_rows, np.uint64), [None] * batch.num_rows
            if len(full):
                starts = bounds[:-1][full]
                keys[full] = mix(np.add.reduceat(mix(numbers), starts) ^ np.bitwise_xor.reduceat(numbers, starts))
                for i, row in zip(full.tolist(), minhashes(numbers, np.append(starts, len(numbers))), strict=True):
                    values[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 pa.array(keys.view(np.int64), mask=np.diff(bounds) == 0), pa.array(values, pa.binary())],
                ["doc_id", "text_hash", "node", "minhashes"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    texts = saved(rows.mapInArrow(describe, "doc_id long, text_hash long, node long, minhashes binary"), "duplicates")
    nodes = saved(texts.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("one"),
        F.first("minhashes").alias("minhashes")), "duplicates")

    clusters = _clusters(nodes, threshold, tolerance)
    linked = _verified(rows, nodes.join(clusters, "node").select("node", "cluster", "copies", "one"), n, threshold)

    found = (texts.join(nodes.select("node", "copies"), "node", "left")
             .join(linked, "node", "left")
             .select("doc_id", "text_hash", F.coalesce("class", "node").alias("class_key"), F.coalesce("copies", F.lit(1)).alias("copies"),
                     (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("links")))
    first = found.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return (found.join(first, "class_key", "left")
            .select("doc_id", "text_hash", "class_key", F.coalesce("class_id", "doc_id").alias("class_id"), "links", "copies"))


def _clusters(nodes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Clusters of sets that pairs still likely to reach the threshold connect: ``node, cluster``."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("minhashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            keys = np.arange(BANDS, dtype=np.uint64)[None].repeat(len(values), axis=0)
            for i in range(ROWS):
                keys = mix(keys ^ values[:, i:BANDS * ROWS:ROWS].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(batch.column("node").to_numpy().repeat(BANDS))],
                ["bucket", "node"])

    checks = least_matches(threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            ids = table.column("node").to_numpy()
            values = np.frombuffer(b"".join(table.column("minhashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            labels = np.empty(len(ids), np.int64)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = values[start:end]

                def likely(row: int, rest: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                    left, matches, seen = np.arange(len(rest)), np.zeros(len(rest), np.int64), 0
                    for count, least in checks:
                        matches = matches + (own[rest[left], seen:count] == own[row, seen:count]).sum(axis=1)
                        left, matches, seen = left[matches >= least], matches[matches >= least], count
                    likely = np.zeros(len(rest), bool)
                    likely[left] = True
                    return likely

                labels[start:end] = start + _connect(end - start, likely)
            linked = labels != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])

    buckets = nodes.select("node", "minhashes").mapInArrow(bands, "bucket long, node long")
    shared = _in_parts(buckets, "bucket").join(nodes.select("node", "minhashes"), "node")
    links = _by_group(shared, "bucket", compare, "a long, b long")
    return linked_groups(links).withColumnRenamed("group", "cluster")


def _verified(docs: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Exact links inside clusters: ``node, linked`` (documents of other sets) and ``class``."""
    members = saved(members, "duplicates")
    wanted = members.select("node", "cluster", "copies", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash"))
    # The wanted texts grow with the corpus, so they are never broadcast.
    rows = (docs.join(wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
            .withColumn("one", F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("node")))
            .where("one = 1").select("node", "cluster", "copies", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["cluster", "low", "high"]):
            ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            part, meets = table.column("own").to_numpy(), table.column("low").to_numpy() != table.column("high").to_numpy()
            linked, labels = np.zeros(len(ids), np.int64), np.empty(len(ids), np.int64)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                reach = _similar(*ngram_sets(table.column("text").slice(start, end - start), n), threshold)
                if meets[start]:
                    # Rows of the same part meet in that part's own task.
                    reach &= part[start:end, None] != part[None, start:end]
                linked[start:end] = reach @ copies[start:end]
                labels[start:end] = start + _connect(end - start, lambda row, rest, reach=reach: reach[row, rest])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(linked), pa.array(ids[labels]), pa.array(meets | (part > 0))],
                ["node", "linked", "first", "split"])

    found = saved(_by_group(_in_parts(rows, "cluster"), "cluster", compare,
                            "node long, linked long, first long, split boolean"), "duplicates", drop_shuffles=True)
    # Only clusters of several parts need their parts' groups joined.
    several = found.where("split").select(F.col("node").alias("a"))
    links = found.join(several, found.node == several.a, "left_semi").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(links).withColumnRenamed("group", "joined")
    return (found.groupBy("node").agg(F.sum("linked").alias("linked"), F.min("first").alias("first"))
            .join(groups, "node", "left").select("node", "linked", F.coalesce("joined", "first").alias("class")))


def _similar(numbers: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """Which of several sets reach the threshold with each other, from their exact intersections."""
    sizes, count = np.diff(bounds), len(bounds) - 1
    owner = np.repeat(np.arange(count), sizes)
    distinct, place, seen = np.unique(numbers, return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[place] > 1
    owner, column = owner[keep], shared[place[keep]]
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        holds = np.zeros((count, min(4096, int(column[-1]) + 1 - first)), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    either = sizes[:, None] + sizes[None] - common
    reach = common >= threshold * either - 1e-6
    np.fill_diagonal(reach, False)
    return reach
