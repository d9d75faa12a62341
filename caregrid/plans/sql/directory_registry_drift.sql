-- Directory fields that differ from the newest registry entry of the organisation's NPI.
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
, compared AS (
  SELECT o.*, c.npi_number AS found, c.organization_name, c.phone, c.city AS r_city, c.state AS r_state, c.postal_code
  FROM directory_orgs o LEFT JOIN chosen c USING (npi_number) WHERE o.npi_number <> ''
)
SELECT id, 'npi_number' AS field, npi_number AS directory_value, NULL AS registry_value FROM compared WHERE found IS NULL
UNION ALL
SELECT id, 'name', name, organization_name FROM compared
WHERE nullif(lower(trim(regexp_replace(organization_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS NOT NULL AND nullif(lower(trim(regexp_replace(name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS DISTINCT FROM nullif(lower(trim(regexp_replace(organization_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '')
  AND nullif(lower(trim(regexp_replace(legal_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS DISTINCT FROM nullif(lower(trim(regexp_replace(organization_name, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '')
UNION ALL
SELECT id, 'main_phone', main_phone, phone FROM compared
WHERE nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') IS NOT NULL AND nullif(regexp_replace(main_phone, '[^0-9]', '', 'g'), '') IS DISTINCT FROM nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
UNION ALL
SELECT id, 'city', city, r_city FROM compared WHERE nullif(lower(trim(regexp_replace(r_city, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS NOT NULL AND nullif(lower(trim(regexp_replace(city, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS DISTINCT FROM nullif(lower(trim(regexp_replace(r_city, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '')
UNION ALL
SELECT id, 'state', state, r_state FROM compared WHERE nullif(lower(trim(regexp_replace(r_state, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS NOT NULL AND nullif(lower(trim(regexp_replace(state, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '') IS DISTINCT FROM nullif(lower(trim(regexp_replace(r_state, '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'))), '')
UNION ALL
SELECT id, 'zip', zip, postal_code FROM compared WHERE nullif(substring(postal_code, 1, 5), '') IS NOT NULL AND nullif(substring(zip, 1, 5), '') IS DISTINCT FROM nullif(substring(postal_code, 1, 5), '')
