-- Scheme and authority of every fetched URL.
SELECT fetch_id, url,
  CASE WHEN regexp_matches(url, '^[^:/?#]+://')
       THEN lower(regexp_extract(url, '^([^:/?#]+)://', 1)) || '://' || regexp_extract(url, '^[^:/?#]+://([^/?#]*)', 1) || '/'
  END AS origin
FROM site_fetches
