-- Sitemap locations declared in fetched robots files, in line order.
WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         coalesce(status = 200 AND body IS NOT NULL AND body <> '', false) AS ok
  FROM site_fetches
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), robots AS (
  SELECT url, generate_subscripts(string_split_regex(body, '\r\n|\n|\r'), 1) AS line_no,
         unnest(string_split_regex(body, '\r\n|\n|\r')) AS line
  FROM (SELECT * FROM site_fetches
        WHERE regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1) = '/robots.txt' AND status = 200
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
  WHERE body IS NOT NULL
), declared AS (
  SELECT url, CAST(line_no AS INTEGER) AS line_no, regexp_replace(regexp_extract(line, '^[^:]*:(.*)$', 1), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS sitemap_url
  FROM robots WHERE contains(lower(line), 'sitemap:')
)
SELECT url, line_no, sitemap_url FROM declared
