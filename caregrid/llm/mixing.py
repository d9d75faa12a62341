"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.4 times its words gives every document once and two documents in five
a second time. Which ones is drawn so that the words given stay on target: two fractions meet at a
time, and one passes mass to the other, counted in words, until either is decided. Each group of
documents is left with one undecided fraction at most; these meet in ever larger groups, down to
one for each source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.tables import saved

#: A word is a run of anything but ASCII space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a first group, and fractions that meet in each later one.
GROUP, MEET = 8192, 64

ROUNDED = "source_rank int, bucket long, doc_id long, size long, copies int, share double, draw double"


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the sum of all sizes by weight; no source gets more than ``most`` times its size.

    What a source can't take is shared among the others by weight, until none is above its limit.
    """
    targets, sharing, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while sharing:
        unit = left / sum(weights[i] for i in sharing)
        full = {i for i in sharing if unit * weights[i] > most * sizes[i]}
        for i in full or sharing:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        sharing -= full
    return targets


def _is_open(share: float) -> bool:
    return 1e-9 < share < 1 - 1e-9


def pair_fractions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the fractions of rows that come sorted by source and bucket, but for one in each.

    Rows come back with their copies; ``share`` is 0 once it is decided.
    """
    held = None
    for batch in batches:
        names, done = list(batch.columns), []
        for row in batch.itertuples(index=False, name=None):
            source, bucket, doc_id, size, copies, share, draw = row
            if held is not None and held[:2] != (source, bucket):
                done.append(held)
                held = None
            if size == 0 or not _is_open(share):
                # Without words there is no mass to pass on.
                done.append((*row[:4], copies + (draw < share), 0.0, draw))
            elif held is None:
                held = row
            else:
                weight, mass = held[3], held[5]
                up = min((1 - mass) * weight, share * size)
                down = min(mass * weight, (1 - share) * size)
                moved = up if draw * (up + down) < down else -down
                pair = ((*held[:5], mass + moved / weight, held[6]), (*row[:5], share - moved / size, draw))
                still = [x for x in pair if _is_open(x[5])]
                done += [(*x[:4], x[4] + (x[5] > 0.5), 0.0, x[6]) for x in pair if not _is_open(x[5])]
                held = still[0] if still else None
        if done:
            yield pd.DataFrame(done, columns=names)
    if held is not None:
        yield pd.DataFrame([held], columns=names)


def _draw(number: Column) -> Column:
    """A number from 0 to 1 out of a hash."""
    return F.pmod(number, F.lit(1 << 52)) / float(1 << 52)


def mix_sources(docs: DataFrame, weight: Callable[[int], float] = lambda rank: rank % 3 + 1,
                most: float = 3.0, seed: int = 0) -> DataFrame:
    """Say how often each document (``doc_id``, ``text``, ``source``) goes into the mixture.

    Sources are ranked by code point, null last, and weigh ``weight(rank)``; see
    :func:`target_sizes`. One row per document: ``doc_id, source, size`` (its words), ``source_size,
    target`` (its source's) and ``copies``. The words taken from a source differ from its target by
    one document's at most. Null texts have no words; a source without words has no copies; repeated
    rows are drawn one by one; other columns are ignored. The same rows give the same mixture,
    however they are partitioned.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    # One row per source, as many as the mixture has weights.
    totals = (sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
              .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = target_sizes([row["size"] for row in totals], [weight(i) for i in range(len(totals))], most)
    sources = spark.createDataFrame(
        [(i, row.source, row["size"], target, target / row["size"] if row["size"] else 0.0,
          max(1, math.ceil(row.n / GROUP))) for i, (row, target) in enumerate(zip(totals, targets, strict=True))],
        "source_rank int, source string, source_size long, target double, ratio double, buckets long")

    order = F.xxhash64("doc_id", "size", F.lit(seed))
    whole = F.floor(F.col("ratio") + 1e-9)
    open_ = (sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .select("source_rank", F.pmod(order, "buckets").alias("bucket"), "doc_id", "size",
                     whole.cast("int").alias("copies"), F.greatest(F.col("ratio") - whole, F.lit(0.0)).alias("share"),
                     _draw(F.xxhash64(order)).alias("draw")))
    decided, buckets = [], max((math.ceil(row.n / GROUP) for row in totals), default=1)
    while True:
        level = (open_.repartition("source_rank", "bucket")
                 .sortWithinPartitions("source_rank", "bucket", F.xxhash64("draw"), "doc_id", "size")
                 .mapInPandas(pair_fractions, ROUNDED))
        level = saved(level, "mixing")
        decided.append(level.where("share = 0"))
        if buckets <= 1:
            break
        buckets = math.ceil(buckets / MEET)
        open_ = (level.where("share > 0").withColumn("bucket", F.floor(F.col("bucket") / MEET))
                 .withColumn("draw", _draw(F.xxhash64("draw"))))
    # One document per source may be left; it goes where the target is nearer.
    decided.append(level.where("share > 0").withColumn("copies", F.col("copies") + F.round("share").cast("int")))
    rows = decided[0]
    for more in decided[1:]:
        rows = rows.union(more)
    return (rows.join(sources, "source_rank")
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def repeat_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The documents of a mixture, each as often as it is taken, with all columns they came with.

    Rows with the same ``doc_id``, ``source`` and number of words are taken equally often.
    """
    copies = mixture.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"),
                         F.col("source").cast("string").alias("from"), size.alias("words"))
    taken = packed.join(copies, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from").eqNullSafe(F.col("source"))
                        & (F.col("words") == F.col("size")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
