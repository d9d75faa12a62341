-- Row counts of one bulk ingest at each stage.
WITH matched AS (
  SELECT * FROM registry_rows WHERE taxonomy_code_1 IN ('324500000X', '3245S0500X') OR taxonomy_code_2 IN ('324500000X', '3245S0500X') OR taxonomy_code_3 IN ('324500000X', '3245S0500X') OR taxonomy_code_4 IN ('324500000X', '3245S0500X') OR taxonomy_code_5 IN ('324500000X', '3245S0500X') OR taxonomy_code_6 IN ('324500000X', '3245S0500X') OR taxonomy_code_7 IN ('324500000X', '3245S0500X') OR taxonomy_code_8 IN ('324500000X', '3245S0500X') OR taxonomy_code_9 IN ('324500000X', '3245S0500X') OR taxonomy_code_10 IN ('324500000X', '3245S0500X') OR taxonomy_code_11 IN ('324500000X', '3245S0500X') OR taxonomy_code_12 IN ('324500000X', '3245S0500X') OR taxonomy_code_13 IN ('324500000X', '3245S0500X') OR taxonomy_code_14 IN ('324500000X', '3245S0500X') OR taxonomy_code_15 IN ('324500000X', '3245S0500X')
), deduped AS (
  SELECT DISTINCT * FROM matched
), norm AS (
  SELECT
    release_file,
    substring(nullif(npi, ''), 1, 10) AS npi_number,
    nullif(org_name, '') AS organization_name,
    nullif(mail_address_1, '') AS address,
    substring(nullif(mail_city, ''), 1, 255) AS city,
    substring(nullif(mail_state, ''), 1, 255) AS state,
    substring(nullif(mail_postal_code, ''), 1, 255) AS postal_code,
    substring(nullif(mail_phone, ''), 1, 255) AS phone,
    substring(nullif(taxonomy_code_1, ''), 1, 255) AS taxonomy_code,
    nullif(taxonomy_group_1, '') AS taxonomy_desc,
    CASE
      WHEN regexp_full_match(last_update_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(last_update_date, '%m/%d/%Y')
      WHEN regexp_full_match(last_update_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(last_update_date, '%Y-%m-%d')
    END AS last_updated
  FROM deduped
), checked AS (
  SELECT *, false AS ingested,
    list_filter([CASE WHEN npi_number IS NULL THEN 'missing_npi' END,
                 CASE WHEN organization_name IS NULL THEN 'missing_name' END], lambda x: x IS NOT NULL) AS errors
  FROM norm
)
SELECT 'csv' AS description,
  (SELECT count(*) FROM registry_rows) AS raw_rows,
  (SELECT count(*) FROM matched) AS matched_rows,
  (SELECT count(*) FROM checked) AS deduped_rows,
  (SELECT count(*) FROM checked WHERE len(errors) = 0) AS valid_rows,
  (SELECT count(*) FROM checked WHERE len(errors) > 0) AS rejected_rows,
  (SELECT count(DISTINCT npi_number) FROM checked WHERE len(errors) = 0) AS prospects
