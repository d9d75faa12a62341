-- The one registry entry that fits an organisation without an NPI by name and by phone or postal code.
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
, chosen AS (
  SELECT * FROM checked WHERE len(errors) = 0
  QUALIFY row_number() OVER (PARTITION BY npi_number ORDER BY release_file DESC NULLS LAST,
    last_updated DESC NULLS LAST, organization_name ASC NULLS FIRST, address ASC NULLS FIRST,
    phone ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST,
    taxonomy_code ASC NULLS FIRST, taxonomy_desc ASC NULLS FIRST) = 1
)
, pairs AS (
  SELECT o.id, c.npi_number FROM directory_orgs o JOIN chosen c
    ON (nullif(lower(trim(regexp_replace(c.organization_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') = nullif(lower(trim(regexp_replace(o.name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') OR nullif(lower(trim(regexp_replace(c.organization_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') = nullif(lower(trim(regexp_replace(o.legal_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), ''))
   AND (nullif(regexp_replace(c.phone, '[^0-9]', '', 'g'), '') = nullif(regexp_replace(o.main_phone, '[^0-9]', '', 'g'), '') OR nullif(substring(c.postal_code, 1, 5), '') = nullif(substring(o.zip, 1, 5), ''))
  WHERE coalesce(o.npi_number, '') = '' AND regexp_full_match(c.npi_number, '[0-9]{10}')
    AND NOT EXISTS (SELECT 1 FROM directory_orgs x WHERE x.npi_number = c.npi_number)
), counted AS (
  SELECT id, count(*) AS n, max(shared) AS shared, min(npi_number) AS npi_number
  FROM (SELECT *, count(*) OVER (PARTITION BY npi_number) AS shared FROM pairs) GROUP BY id
)
SELECT o.id, CASE WHEN n IS NULL THEN 'none' WHEN n = 1 AND shared = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
  CASE WHEN n = 1 AND shared = 1 THEN c.npi_number END AS npi_number, coalesce(n, 0) AS n_candidates
FROM directory_orgs o LEFT JOIN counted c USING (id) WHERE coalesce(o.npi_number, '') = ''
