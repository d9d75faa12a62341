-- The event log: shaped events numbered in arrival order (received_at, then raw_id).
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
SELECT CAST(row_number() OVER (ORDER BY received_at, raw_id) AS BIGINT) AS id, raw_id, event_type,
  "timestamp", session_name
FROM shaped
