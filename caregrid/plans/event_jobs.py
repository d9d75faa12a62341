"""Agent run event jobs over raw hook records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.operators import events as E
from caregrid.sources.sinks import RunOutputs
from caregrid.sources.tables import read_table, stream_table
from caregrid.streaming import events_stream as S


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hook_events")


def _shaped(spark: SparkSession, root: str, keep_text: bool = False) -> DataFrame:
    return E.shape_events(E.distinct_records(_raw(spark, root)), keep_text=keep_text)["events"]


def shape_run_events(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Typed run events, one per raw id; unknown hook types are quarantined."""
    shaped = E.shape_events(E.distinct_records(_raw(spark, root)))
    out = outputs or RunOutputs(spark, "shape_run_events")
    out.write("quarantined", shaped["quarantined"])
    return shaped["events"]


def session_token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Final token usage and call counts per enrichment session."""
    return E.session_token_usage(_shaped(spark, root))


def agent_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long each agent ran in each session."""
    return E.agent_run_durations(_shaped(spark, root))


def tool_call_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tool calls paired start to end, with duration and result size."""
    return E.tool_call_pairs(_shaped(spark, root, keep_text=True))


def append_run_events(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Stream the hook records into the event log with consecutive ids and return the whole log.

    The files of a finished table come in any order, so all events are numbered once the stream is drained."""
    out = outputs or RunOutputs(spark, "append_run_events")
    source = stream_table(spark, root, "hook_events", max_files_per_trigger=1000)
    S.run_append_stream(spark, source, f"{out.root}/log", f"{out.root}/quarantined", f"{out.root}/checkpoint",
                        lateness=None)
    return spark.read.parquet(f"{out.root}/log").select("id", "raw_id", "event_type", "timestamp", "session_name")


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest events of the log under three filters: no filter (100),
    tool ends of the organisation-profile agent (5), and every event of the
    session of the smallest raw id (limit 0, meaning all)."""
    out = RunOutputs(spark, "latest_events")
    out.write("log", E.event_log(_raw(spark, root)))
    log = out.read("log")
    first_session = (_raw(spark, root).orderBy("raw_id").select("session_name").limit(1).collect())
    session = first_session[0][0] if first_session else None
    cases = [
        ("last_100", E.latest_events(log, 100)),
        ("org_info_tool_ends_5", E.latest_events(log, 5, agent_name="Org Info Agent", event_type="tool_end")),
        ("first_session_all", E.latest_events(log, 0, session_name=session) if session
         else log.limit(0).withColumn("page_pos", F.lit(0))),
    ]
    result = None
    for name, df in cases:
        part = df.select(F.lit(name).alias("case_name"), F.col("page_pos").cast("int"), "id")
        result = part if result is None else result.unionByName(part)
    return result


def token_usage_windows_stream(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Hourly token figures per agent from the hook stream, with a two-hour
    lateness allowance; windows are written as they close."""
    out = outputs or RunOutputs(spark, "token_usage_windows_stream")
    source = stream_table(spark, root, "hook_events")
    query = (S.token_usage_windows(source).writeStream.outputMode("append").format("parquet")
             .option("path", f"{out.root}/windows").option("checkpointLocation", f"{out.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out.root}/windows")
