"""Agent run events: typing raw hook records, the consecutive-id event log,
its queries, and per-session, per-agent and per-tool summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.operators.common import with_sequential_ids
from caregrid.operators.prospects import page

# The hook types a run reports.
EVENT_TYPES = ("agent_start", "agent_end", "llm_start", "llm_end", "tool_start", "tool_end", "handoff")

# Usage counters snapshotted on every event.
USAGE_KEYS = ("requests", "input_tokens", "output_tokens", "total_tokens")

# Longest preview of prompts, responses, outputs and tool results, in characters.
PREVIEW_CHARS = 500


def _preview() -> Column:
    return F.substring("text", 1, PREVIEW_CHARS)


def _details() -> Column:
    def m(*pairs):
        return F.map_filter(F.create_map(*[x for k, v in pairs for x in (F.lit(k), v)]),
                            lambda k, v: v.isNotNull())
    tool = [("tool_name", F.col("tool_name")), ("tool_call_id", F.col("tool_call_id")),
            ("tool_arguments", F.col("tool_arguments"))]
    empty = F.create_map().cast("map<string,string>")
    return (F.when(F.col("hook") == "agent_start", empty)
            .when(F.col("hook") == "agent_end", m(("output_preview", _preview())))
            .when(F.col("hook") == "llm_start", m(("system_prompt_preview", _preview())))
            .when(F.col("hook") == "llm_end", m(("response_preview", _preview())))
            .when(F.col("hook") == "tool_start", m(*tool))
            .when(F.col("hook") == "tool_end", m(*tool, ("result_preview", _preview())))
            .when(F.col("hook") == "handoff", m(("to_agent", F.col("to_agent")))))


def _usage() -> Column:
    all_null = F.col("requests").isNull()
    for k in USAGE_KEYS[1:]:
        all_null = all_null & F.col(k).isNull()
    usage = F.create_map(*[x for k in USAGE_KEYS for x in (F.lit(k), F.col(k).cast("bigint"))])
    return F.when(~all_null, usage)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``raw_id``: replays are exact copies, so any copy serves.
    ``dropDuplicates`` on the key is a partial aggregate, so a replay storm
    collapses map-side."""
    return raw.dropDuplicates(["raw_id"])


def shape_events(raw: DataFrame, keep_text: bool = False) -> dict[str, DataFrame]:
    """Typed run events from raw hook records (``events``) and the records
    with an unknown hook type (``quarantined``).

    ``usage`` snapshots the four counters (NULL when all are NULL);
    ``details`` carries the per-type fields with previews cut to 500
    characters, NULL values left out. Works on batch and streaming frames.
    """
    known = F.col("hook").isin(*EVENT_TYPES)
    shaped = raw.filter(known).select(
        "raw_id", F.col("hook").alias("event_type"), F.col("occurred_at").alias("timestamp"),
        "agent_name", "session_name", "tool_name", "tool_call_id",
        _usage().alias("usage"), _details().alias("details"),
        *([F.col("text").alias("_text"), "received_at"] if keep_text else []))
    quarantined = raw.filter(~known | F.col("hook").isNull()).withColumn("reason", F.lit("unknown_hook"))
    return {"events": shaped, "quarantined": quarantined}


def event_log(raw: DataFrame) -> DataFrame:
    """The event log as a batch: shaped events numbered 1, 2, 3, ... in
    arrival order (``received_at``, then ``raw_id``), each raw id once."""
    shaped = shape_events(distinct_records(raw), keep_text=True)["events"]
    return with_sequential_ids(shaped, [F.col("received_at"), F.col("raw_id")]).drop("_text")


def latest_events(log: DataFrame, limit: int = 100, agent_name: str | None = None,
                  session_name: str | None = None, event_type: str | None = None) -> DataFrame:
    """The last ``limit`` events matching the filters, oldest first
    (``limit`` 0 means all; a negative limit is an error). Empty filters
    constrain nothing; matching is exact."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    rows = log
    for col, val in (("agent_name", agent_name), ("session_name", session_name), ("event_type", event_type)):
        if val:
            rows = rows.filter(F.col(col) == F.lit(val))
    if limit == 0:
        numbered = with_sequential_ids(rows, [F.col("id")], id_col="page_pos", start=0)
        return numbered.withColumn("page_pos", F.col("page_pos").cast("int"))
    newest = rows.orderBy(F.col("id").desc()).limit(limit)
    return page(newest, ["id"], 0, limit)


def session_token_usage(events: DataFrame) -> DataFrame:
    """Per session: the usage of its last event carrying usage (by timestamp
    then raw id), event, model-call and tool-call counts, first and last time."""
    ev = events.filter(F.col("session_name").isNotNull())
    order = F.when(F.col("usage").isNotNull(), F.struct("timestamp", "raw_id"))
    agg = ev.groupBy("session_name").agg(
        F.max_by("usage", order).alias("_u"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "llm_end").alias("n_llm_calls"),
        F.count_if(F.col("event_type") == "tool_start").alias("n_tool_calls"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    return agg.select("session_name", *[F.col("_u")[k].alias(k) for k in USAGE_KEYS],
                      "n_events", "n_llm_calls", "n_tool_calls", "first_at", "last_at")


def _seconds(end: Column, start: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def agent_run_durations(events: DataFrame) -> DataFrame:
    """Per session and agent with both a start and an end event: the earliest
    start, the latest end, the seconds between, and its handoff count."""
    ev = events.filter(F.col("session_name").isNotNull())
    agg = ev.groupBy("session_name", "agent_name").agg(
        F.min(F.when(F.col("event_type") == "agent_start", F.col("timestamp"))).alias("started_at"),
        F.max(F.when(F.col("event_type") == "agent_end", F.col("timestamp"))).alias("ended_at"),
        F.count_if(F.col("event_type") == "handoff").alias("n_handoffs"))
    return (agg.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
            .select("session_name", "agent_name", "started_at", "ended_at",
                    _seconds(F.col("ended_at"), F.col("started_at")).alias("seconds"), "n_handoffs"))


def tool_call_pairs(events_with_text: DataFrame) -> DataFrame:
    """One row per tool call id: tool name (from the start, else the end),
    earliest start, latest end, seconds between and the length of the latest
    end's full result text."""
    ev = events_with_text.filter(F.col("event_type").isin("tool_start", "tool_end")
                                 & F.col("tool_call_id").isNotNull())
    start = F.col("event_type") == "tool_start"
    end = F.col("event_type") == "tool_end"
    agg = ev.groupBy("tool_call_id").agg(
        F.min_by(F.col("tool_name"), F.when(start & F.col("tool_name").isNotNull(),
                                            F.struct("timestamp", "raw_id"))).alias("_start_name"),
        F.max_by(F.col("tool_name"), F.when(end & F.col("tool_name").isNotNull(),
                                            F.struct("timestamp", "raw_id"))).alias("_end_name"),
        F.min(F.when(start, F.col("timestamp"))).alias("started_at"),
        F.max(F.when(end, F.col("timestamp"))).alias("ended_at"),
        F.max_by(F.length("_text"), F.when(end, F.struct("timestamp", "raw_id"))).alias("result_chars"))
    return agg.select("tool_call_id", F.coalesce("_start_name", "_end_name").alias("tool_name"),
                      "started_at", "ended_at", _seconds(F.col("ended_at"), F.col("started_at")).alias("seconds"),
                      F.col("result_chars").cast("int"))
