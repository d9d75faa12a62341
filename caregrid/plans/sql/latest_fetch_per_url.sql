-- The latest fetch of every URL with its fetch count and usability.
WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         coalesce(status = 200 AND body IS NOT NULL AND body <> '', false) AS ok
  FROM site_fetches
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT url, fetch_id, status, fetched_at, ok, n_fetches FROM latest
