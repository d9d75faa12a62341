-- Every bucketed URL with its latest fetched body; empty buckets give one row with a null URL.
WITH staged AS (
  SELECT npi, output_id, produced_at, payload,
         'rehab_confirmation_' || regexp_replace(npi, '[^\p{L}\p{N}._-]', '_', 'g') || '.json' AS artifact_name
  FROM confirmation_outputs
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY produced_at DESC, output_id DESC) = 1
), j AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN payload END AS pj,
    coalesce(json_valid(payload), false) AS parses
  FROM staged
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
), gate AS (
  SELECT npi, official_url, confidence_score,
    CASE WHEN NOT valid THEN 'invalid' WHEN official_url IS NULL OR official_url = '' THEN 'no_official_url' END AS drop_reason
  FROM typed
), latest AS (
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
), sites AS (
  SELECT npi, lower(regexp_extract(official_url, '^([^:/?#]+)://', 1)) || '://' ||
              regexp_extract(official_url, '^[^:/?#]+://([^/?#]*)', 1) || '/' AS origin
  FROM gate WHERE drop_reason IS NULL AND regexp_matches(official_url, '^[^:/?#]+://')
), candidates AS (
  SELECT npi, origin || 'sitemap.xml' AS sitemap_url, 1 AS candidate_rank FROM sites
  UNION ALL SELECT npi, origin || 'sitemap_index.xml', 2 FROM sites
  UNION ALL SELECT npi, origin || 'sitemap/', 3 FROM sites
  UNION ALL SELECT npi, origin || 'sitemap1.xml', 4 FROM sites
  UNION ALL
  SELECT s.npi, d.sitemap_url, 4 + CAST(row_number() OVER (PARTITION BY s.npi, d.url ORDER BY d.line_no) AS INTEGER)
  FROM sites s JOIN declared d ON d.url = s.origin || 'robots.txt'
), resolved AS (
  SELECT c.npi, c.sitemap_url, CAST(c.candidate_rank AS INTEGER) AS candidate_rank, l.body
  FROM candidates c JOIN latest l ON l.url = c.sitemap_url AND l.ok
  QUALIFY row_number() OVER (PARTITION BY c.npi ORDER BY c.candidate_rank) = 1
), entries AS (
  SELECT npi,
    CASE WHEN len(regexp_extract_all(body, '<loc>([^<]*)</loc>', 1)) > 0
         THEN list_transform(regexp_extract_all(body, '<loc>([^<]*)</loc>', 1), lambda s: regexp_replace(s, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'))
         ELSE list_filter(list_transform(string_split_regex(body, '\r\n|\n|\r'), lambda s: regexp_replace(s, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')),
                          lambda s: regexp_matches(s, '^https?://'))
    END AS e
  FROM resolved
), flat AS (
  SELECT npi, unnest(e) AS url, generate_subscripts(e, 1) AS i FROM entries
), pages AS (
  SELECT npi, url, min(i) AS i FROM flat
  WHERE url <> '' AND NOT regexp_matches(lower(regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1)), '\.(pdf|jpg|jpeg|png|gif|svg|webp|css|js|ico|xml|zip|mp4)$')
  GROUP BY npi, url
), sitemap_pages AS (
  SELECT npi, CAST(row_number() OVER (PARTITION BY npi ORDER BY i) - 1 AS INTEGER) AS pos, url FROM pages
), labelled AS (
  SELECT npi, pos, url,
    CASE lower(regexp_extract(regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1), '^/([^/]*)', 1))
      WHEN 'about' THEN 'ORG_INFO' WHEN 'our-team' THEN 'ORG_INFO'
      WHEN 'programs' THEN 'PROGRAMS_CARE'
      WHEN 'admissions' THEN 'ADMISSIONS_FINANCIAL' WHEN 'insurance' THEN 'ADMISSIONS_FINANCIAL'
      WHEN 'locations' THEN 'LOCATIONS_FACILITIES' WHEN 'contact' THEN 'LOCATIONS_FACILITIES'
    END AS bucket
  FROM sitemap_pages
), bucketed AS (
  SELECT npi, bucket, list(url ORDER BY pos) AS urls, CAST(count(*) AS INTEGER) AS n_urls
  FROM (SELECT npi, bucket, url, min(pos) AS pos FROM labelled WHERE bucket IS NOT NULL GROUP BY ALL)
  GROUP BY npi, bucket
), attached AS (
  SELECT b.npi, b.bucket, u.url, coalesce(l.status = 200, false) AS has_page,
         CASE WHEN l.status = 200 THEN l.body END AS body
  FROM bucketed b, unnest(b.urls) AS u(url) LEFT JOIN latest l ON l.url = u.url
  UNION ALL
  SELECT r.npi, k.bucket, NULL, false, NULL
  FROM resolved r CROSS JOIN (VALUES ('ORG_INFO'), ('PROGRAMS_CARE'), ('ADMISSIONS_FINANCIAL'), ('LOCATIONS_FACILITIES')) k(bucket)
  WHERE NOT EXISTS (SELECT 1 FROM bucketed b WHERE b.npi = r.npi AND b.bucket = k.bucket)
)
SELECT npi, bucket, url, has_page, body FROM attached
