-- How long each agent ran in each session, with its handoffs.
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
, a AS (
  SELECT session_name, agent_name,
    min("timestamp") FILTER (WHERE event_type = 'agent_start') AS started_at,
    max("timestamp") FILTER (WHERE event_type = 'agent_end') AS ended_at,
    count(*) FILTER (WHERE event_type = 'handoff') AS n_handoffs
  FROM shaped WHERE session_name IS NOT NULL GROUP BY ALL
)
SELECT session_name, agent_name, started_at, ended_at,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds, n_handoffs
FROM a WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
