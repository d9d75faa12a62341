"""Building blocks used by many operators: picking one row per key, assigning
consecutive ids, and null-safe comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.session import shared_dir


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order``.

    Written as ``row_number() == 1`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task forwards at most
    one row per key, so a key holding a large share of the rows does not pile
    up in a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: NULL equals NULL."""
    return ~a.eqNullSafe(b)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_sequential_ids(df: DataFrame, order: Sequence[Column], id_col: str = "id",
                        start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps.

    The rows are range-partitioned on the order, sorted inside each partition
    and materialised once; ``monotonically_increasing_id`` then gives each
    row its partition and its place inside it. The per-partition row counts
    (one row per partition, so their size is bounded by the partition count)
    are turned into offsets and broadcast back. No step gathers the data in a
    single task, and the materialised copy makes the numbering stable under
    task retries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged)
    ranged = (ranged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_off") + F.col("_pos")).cast("bigint") + start_col.cast("bigint"))
            .drop("_mid", "_part", "_pos", "_off"))
