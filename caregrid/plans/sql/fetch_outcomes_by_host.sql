-- Fetch outcomes per host (no user info or port, lower-cased).
WITH f AS (
  SELECT *, CASE WHEN regexp_matches(url, '^[^:/?#]+://') THEN
    lower(regexp_replace(regexp_replace(regexp_extract(url, '^[^:/?#]+://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''))
  END AS host
  FROM site_fetches
)
SELECT host, count(*) AS fetches,
  count(*) FILTER (WHERE status = 200 AND body IS NOT NULL AND body <> '') AS ok,
  count(*) FILTER (WHERE status = 200 AND (body IS NULL OR body = '')) AS empty,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(DISTINCT url) AS distinct_urls
FROM f GROUP BY host
