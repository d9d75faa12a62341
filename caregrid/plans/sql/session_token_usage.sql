-- Final token usage, event and call counts per enrichment session.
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
, s AS (SELECT * FROM shaped WHERE session_name IS NOT NULL),
last_usage AS (
  SELECT session_name, usage FROM s WHERE usage IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_name ORDER BY "timestamp" DESC, raw_id DESC) = 1
)
SELECT s.session_name, u.usage['requests'] AS requests, u.usage['input_tokens'] AS input_tokens,
  u.usage['output_tokens'] AS output_tokens, u.usage['total_tokens'] AS total_tokens,
  count(*) AS n_events, count(*) FILTER (WHERE event_type = 'llm_end') AS n_llm_calls,
  count(*) FILTER (WHERE event_type = 'tool_start') AS n_tool_calls, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM s LEFT JOIN last_usage u USING (session_name)
GROUP BY s.session_name, u.usage
