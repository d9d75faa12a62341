-- Tool calls paired start to end with duration and full result length.
WITH dedup AS (
  SELECT * FROM hook_events QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY received_at) = 1
), shaped AS (
  SELECT raw_id, hook AS event_type, occurred_at AS "timestamp", agent_name, session_name, tool_name, tool_call_id,
    received_at, text,
    CASE WHEN requests IS NULL AND input_tokens IS NULL AND output_tokens IS NULL AND total_tokens IS NULL THEN NULL
         ELSE MAP {'requests': requests, 'input_tokens': input_tokens, 'output_tokens': output_tokens,
                   'total_tokens': total_tokens} END AS usage
  FROM dedup
  WHERE hook IN ('agent_start', 'agent_end', 'llm_start', 'llm_end', 'tool_start', 'tool_end', 'handoff')
)
, t AS (SELECT * FROM shaped WHERE event_type IN ('tool_start', 'tool_end') AND tool_call_id IS NOT NULL),
agg AS (
  SELECT tool_call_id,
    arg_min(tool_name, ("timestamp", raw_id)) FILTER (WHERE event_type = 'tool_start' AND tool_name IS NOT NULL) AS sn,
    arg_max(tool_name, ("timestamp", raw_id)) FILTER (WHERE event_type = 'tool_end' AND tool_name IS NOT NULL) AS en,
    min("timestamp") FILTER (WHERE event_type = 'tool_start') AS started_at,
    max("timestamp") FILTER (WHERE event_type = 'tool_end') AS ended_at,
    arg_max(length(text), ("timestamp", raw_id)) FILTER (WHERE event_type = 'tool_end') AS result_chars
  FROM t GROUP BY tool_call_id
)
SELECT tool_call_id, coalesce(sn, en) AS tool_name, started_at, ended_at,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds, CAST(result_chars AS INTEGER) AS result_chars
FROM agg
