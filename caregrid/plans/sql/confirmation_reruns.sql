-- How each NPI's saved confirmations changed across reruns: runs, valid runs, distinct official URLs,
-- the latest and previous valid run's URL and whether it changed.
WITH j AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN payload END AS pj,
    coalesce(json_valid(payload), false) AS parses
  FROM confirmation_outputs
), t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(pj, '$.confidence_score') END AS score_t,
    CASE WHEN is_obj THEN json_type(pj, '$.other_important_urls') END AS urls_t
  FROM (SELECT *, coalesce(parses AND json_type(pj) = 'OBJECT', false) AS is_obj FROM j)
), v AS (
  SELECT *,
    CASE
      WHEN score_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(pj, '$.confidence_score') AS BIGINT)
      WHEN score_t = 'DOUBLE' AND TRY_CAST(json_extract(pj, '$.confidence_score') AS DOUBLE)
                                  = floor(TRY_CAST(json_extract(pj, '$.confidence_score') AS DOUBLE))
        THEN TRY_CAST(TRY_CAST(json_extract(pj, '$.confidence_score') AS DOUBLE) AS BIGINT)
      WHEN score_t = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(pj, '$.confidence_score'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(json_extract_string(pj, '$.confidence_score'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS BIGINT)
    END AS score_val
  FROM t
), r AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'bad_json'
      WHEN score_t IS NULL OR score_t = 'NULL' THEN 'missing_score'
      WHEN score_val IS NULL OR score_val NOT BETWEEN 1 AND 5 THEN 'bad_score'
      WHEN coalesce(json_type(pj, '$.official_url') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(pj, '$.rehab_official_name') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(pj, '$.parent_company_name') NOT IN ('VARCHAR', 'NULL'), false)
        OR (urls_t IS NOT NULL AND urls_t <> 'NULL' AND (urls_t <> 'ARRAY' OR NOT coalesce(
              list_bool_and(list_transform(json_type(pj, '$.other_important_urls[*]'), lambda x: x = 'VARCHAR')), true)))
        THEN 'bad_field'
    END AS reason
  FROM v
), typed AS (
  SELECT *, reason IS NULL AS valid,
    CASE WHEN reason IS NULL THEN json_extract_string(pj, '$.official_url') END AS official_url,
    CASE WHEN reason IS NULL THEN coalesce(CAST(json_extract_string(pj, '$.other_important_urls[*]') AS VARCHAR[]),
                                           CAST([] AS VARCHAR[])) END AS other_important_urls,
    CASE WHEN reason IS NULL THEN json_extract_string(pj, '$.rehab_official_name') END AS rehab_official_name,
    CASE WHEN reason IS NULL THEN CAST(score_val AS INTEGER) END AS confidence_score,
    CASE WHEN reason IS NULL THEN json_extract_string(pj, '$.parent_company_name') END AS parent_company_name
  FROM r
),
ok_runs AS (
  SELECT npi, output_id, confidence_score,
    nullif(regexp_replace(official_url, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS url,
    row_number() OVER (PARTITION BY npi ORDER BY produced_at DESC, output_id DESC) AS rn
  FROM typed WHERE valid
),
runs AS (SELECT npi, count(*) AS runs, count(*) FILTER (WHERE valid) AS valid_runs FROM typed GROUP BY npi),
urls AS (SELECT npi, count(DISTINCT url) AS distinct_urls FROM ok_runs GROUP BY npi)
SELECT r.npi, CAST(r.runs AS INTEGER) AS runs, CAST(r.valid_runs AS INTEGER) AS valid_runs,
  CAST(coalesce(u.distinct_urls, 0) AS INTEGER) AS distinct_urls,
  l.url AS latest_url, l.confidence_score AS latest_score, p.url AS previous_url,
  CASE WHEN p.npi IS NOT NULL THEN l.url IS DISTINCT FROM p.url END AS url_changed
FROM runs r
LEFT JOIN urls u ON u.npi = r.npi
LEFT JOIN ok_runs l ON l.npi = r.npi AND l.rn = 1
LEFT JOIN ok_runs p ON p.npi = r.npi AND p.rn = 2
