"""Streaming directory changes: changes arrive in any micro-batches and out
of seq order; they are landed exactly once and applied in seq order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.operators import maintenance as M
from caregrid.operators.search import Directory


def land_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Land one micro-batch in the change log as its own ``batch_id``
    partition; a retried batch replaces exactly its own rows."""
    (batch.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(log_path))


def landed_changes(spark: SparkSession, log_path: str) -> DataFrame:
    """Every landed change once (by change id), whatever batch it came in."""
    return spark.read.parquet(log_path).drop("batch_id").dropDuplicates(["change_id"])


def run_change_stream(spark: SparkSession, source: DataFrame, log_path: str, checkpoint: str) -> None:
    query = (source.writeStream
             .foreachBatch(lambda df, bid: land_batch(df, bid, log_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def apply_landed(spark: SparkSession, base: Directory, log_path: str) -> dict[str, DataFrame]:
    """Apply the landed changes to the base tables.

    A change waits until every smaller seq of its target has been landed; at
    the end of the stream everything landed is applied, so the result equals
    a batch application of the whole feed regardless of batch boundaries or
    restarts.
    """
    return M.apply_changes(base, landed_changes(spark, log_path))
