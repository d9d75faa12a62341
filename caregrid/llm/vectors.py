"""Searching all vectors for a set of queries, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.tables import whole_groups
from caregrid.session import ship_package

#: Vectors that one task searches, and queries that it searches them for.
BLOCK, QUERIES = 16_384, 4_096

#: (query ids, query vectors, candidate ids, candidate vectors, k) -> (query row, candidate row, score)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def is_complete(vector: Column) -> Column:
    """Whether a vector holds numbers alone: it isn't null or empty and has no null, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def search_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int, score: str) -> DataFrame:
    """The ``k`` best vectors for each query, by a search within each block.

    ``vectors`` has ``vec_id`` and ``vector``; a query never finds its own id. Every query meets every block once,
    in a task that holds one block of vectors and one of queries, and returns k rows for each query.
    Vectors of different length don't meet. Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"),
                          F.size("vector").alias("size"), is_query.alias("asks"))
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = -(-counts.n // BLOCK) or 1, -(-counts.asking // QUERIES) or 1
    place = F.xxhash64("vec_id")
    held = rows.select("size", F.pmod(place, F.lit(blocks)).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                       F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where("asks").select("size", F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, blocks - 1)))).alias("block"),
                                      F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"),
                                      "asks", "vec_id", "vector")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["size", "block", "query_block"]):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                part = table.slice(start, end - start).combine_chunks()
                ids, asks = part.column("vec_id").to_numpy(), part.column("asks").to_numpy()
                values = part.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
                query, other, found = search(ids[asks], values[asks], ids[~asks], values[~asks], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[asks][query]), pa.array(ids[~asks][other]), pa.array(found)], ["query_id", "vec_id", "score"])

    keys = ["size", "block", "query_block"]
    found = (held.union(asked).repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(find, f"query_id long, vec_id long, score {score}").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
