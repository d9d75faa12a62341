-- The newest events of the log under three filters, oldest first.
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
, log AS (SELECT *, row_number() OVER (ORDER BY received_at, raw_id) AS id FROM shaped),
first_session AS (SELECT session_name FROM hook_events ORDER BY raw_id LIMIT 1),
c1 AS (SELECT id FROM log ORDER BY id DESC LIMIT 100),
c2 AS (SELECT id FROM log WHERE agent_name = 'Org Info Agent' AND event_type = 'tool_end' ORDER BY id DESC LIMIT 5),
c3 AS (SELECT id FROM log WHERE session_name = (SELECT session_name FROM first_session))
SELECT 'last_100' AS case_name, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS page_pos, CAST(id AS BIGINT) AS id FROM c1
UNION ALL SELECT 'org_info_tool_ends_5', CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER), CAST(id AS BIGINT) FROM c2
UNION ALL SELECT 'first_session_all', CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER), CAST(id AS BIGINT) FROM c3
