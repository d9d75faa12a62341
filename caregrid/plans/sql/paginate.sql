-- Offset pages of organisations ordered by id.
WITH o AS (SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS r FROM directory_orgs),
n AS (SELECT count(*) AS n FROM directory_orgs)
SELECT 'skip_0_take_10' AS case_name, CAST(r AS INTEGER) AS page_pos, id FROM o WHERE r < 10
UNION ALL SELECT 'skip_990_take_20', CAST(r - 990 AS INTEGER), id FROM o WHERE r >= 990 AND r < 1010
UNION ALL SELECT 'skip_past_end_take_5', CAST(r - (n + 10) AS INTEGER), id FROM o, n WHERE r >= n + 10 AND r < n + 15
UNION ALL SELECT 'skip_3_take_0', CAST(r - 3 AS INTEGER), id FROM o WHERE false
