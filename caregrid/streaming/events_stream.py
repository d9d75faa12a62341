"""Streaming event log: hook records arrive as a stream and are appended to
the run event log with consecutive ids, exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.operators import events as E
from caregrid.operators.common import with_sequential_ids
from caregrid.session import path_exists

LOG_COLUMNS = ("id", "raw_id", "event_type", "timestamp", "agent_name", "session_name", "tool_name",
               "tool_call_id", "usage", "details")


def _read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    # A batch without rows leaves a folder without data.
    return spark.read.parquet(path) if path_exists(spark, f"{path}/batch_id=*") else None


def _write_part(rows: DataFrame, path: str, batch_id: int, mode: str = "overwrite") -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _append(spark: SparkSession, due: DataFrame, log: DataFrame | None, log_path: str, batch_id: int, mode: str) -> None:
    """Number the events of ``due`` that the log lacks and write them after its last id."""
    top = 0
    if log is not None:
        due = due.join(log.select("raw_id"), "raw_id", "left_anti")
        top = log.agg(F.max("id")).first()[0] or 0
    due = due.withColumn("timestamp", F.coalesce("timestamp", F.current_timestamp()))
    numbered = with_sequential_ids(due, [F.col("received_at"), F.col("raw_id")], start=top + 1)
    _write_part(numbered.select(*LOG_COLUMNS), log_path, batch_id, mode)


def append_batch(spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str, quarantine_path: str,
                 held_path: str | None = None, lateness: dt.timedelta | None = dt.timedelta(hours=1)) -> None:
    """Land one micro-batch of raw hook records and append the events that are due.

    Events are numbered in arrival order (``received_at``, then ``raw_id``). As a batch may hold records that arrived
    before those of an earlier batch, an event is held back until the newest record seen is ``lateness`` younger; with
    ``lateness`` None, all are held until ``close_log``. A record that comes later than that is appended at once.

    Every batch writes its own ``batch_id`` partitions and reads only those of earlier batches besides, so a retried
    batch replaces exactly its own rows. Replays are recognised by ``raw_id``, across batches and restarts.
    """
    held_path = held_path or f"{log_path}-held"
    shaped = E.shape_events(E.distinct_records(batch), keep_text=True)
    _write_part(shaped["quarantined"], quarantine_path, batch_id)
    _write_part(shaped["events"].select("received_at", *LOG_COLUMNS[1:]), held_path, batch_id)
    held = _read_parts(spark, held_path)
    if lateness is None or held is None:
        return
    held = held.filter(F.col("batch_id") <= batch_id)
    seen = held.agg(F.max("received_at").alias("now"),
                    F.max(F.when(F.col("batch_id") < batch_id, F.col("received_at"))).alias("before")).first()
    if seen.now is None:
        return
    due = held.filter(F.col("received_at") <= F.lit(seen.now - lateness))
    if seen.before is not None:
        # What was due before is in the log, but for this batch's late records.
        due = due.filter((F.col("received_at") > F.lit(seen.before - lateness)) | (F.col("batch_id") == batch_id))
    log = _read_parts(spark, log_path)
    _append(spark, E.distinct_records(due.drop("batch_id")),
            None if log is None else log.filter(F.col("batch_id") < batch_id), log_path, batch_id, "overwrite")


def close_log(spark: SparkSession, log_path: str, held_path: str | None = None) -> None:
    """Append every event that is still held back. Closing twice, or going on with the stream, repeats nothing."""
    held = _read_parts(spark, held_path or f"{log_path}-held")
    if held is None:
        return
    last = held.agg(F.max("batch_id")).first()[0]
    _append(spark, E.distinct_records(held.drop("batch_id")), _read_parts(spark, log_path), log_path, last, "append")


def run_append_stream(spark: SparkSession, source: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                      lateness: dt.timedelta | None = dt.timedelta(hours=1), close: bool = True) -> None:
    """Drain ``source`` (a streaming frame of raw hook records) into the event log with an ``availableNow`` trigger.

    Progress is checkpointed, so a restarted query continues where it stopped. With ``close`` false, events that are
    still held back wait for the next run.
    """
    query = (source.writeStream
             .foreachBatch(lambda df, bid: append_batch(spark, df, bid, log_path, quarantine_path, lateness=lateness))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if close:
        close_log(spark, log_path)


def token_usage_windows(source: DataFrame, lateness: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Hourly token figures per agent over a stream of raw hook records.

    Events are shaped statelessly, replays within the lateness allowance are
    dropped by raw id, and event-time windows close once the watermark passes
    them. Per (window, agent): events, model calls, the largest cumulative
    total-token count reported and an estimate of distinct sessions.
    """
    shaped = E.shape_events(source)["events"]
    deduped = (shaped.withWatermark("timestamp", lateness)
               .dropDuplicatesWithinWatermark(["raw_id"]))
    return (deduped.groupBy(F.window("timestamp", window).alias("w"), "agent_name")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("event_type") == "llm_end", 1)).alias("n_llm_calls"),
                 F.max(F.col("usage")["total_tokens"]).alias("max_total_tokens"),
                 F.approx_count_distinct("session_name").alias("approx_sessions"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "agent_name", "n_events", "n_llm_calls", "max_total_tokens", "approx_sessions"))
