-- Landed registry API pages accepted by the paging rule (200 per page, at most 6 pages).
WITH latest AS (
  SELECT * FROM registry_responses
  WHERE skip IN (0, 200, 400, 600, 800, 1000)
  QUALIFY row_number() OVER (PARTITION BY description, skip
                             ORDER BY fetched_at DESC, len(coalesce(results, [])) DESC) = 1
), pages AS (
  SELECT description, skip, fetched_at, results,
         CASE WHEN results IS NULL THEN 0 ELSE len(results) END AS n_results
  FROM latest
), walk AS (
  SELECT *, coalesce(sum(CASE WHEN n_results = 200 THEN 1 ELSE 0 END) OVER (
           PARTITION BY description ORDER BY skip ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS full_before
  FROM pages
), accepted AS (
  SELECT * FROM walk WHERE full_before * 200 = skip AND n_results > 0
)
SELECT description, skip, n_results,
  sum(CASE WHEN n_results = 200 THEN 1 ELSE 0 END) OVER (PARTITION BY description) = 6 AS hit_cap
FROM accepted
