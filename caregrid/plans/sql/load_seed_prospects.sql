-- The hand-kept seed list as prospects: cleaned text, per-row dates, one row per NPI.
WITH s AS (
  SELECT
    CASE WHEN npi_number IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE npi_number END AS npi_number,
    CASE WHEN organization_name IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE organization_name END AS organization_name,
    CASE WHEN last_updated_nppes IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE last_updated_nppes END AS last_updated_nppes,
    CASE WHEN facility_name IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE facility_name END AS facility_name,
    CASE WHEN address IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE address END AS address,
    CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE city END AS city,
    CASE WHEN state IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE state END AS state,
    CASE WHEN postal_code IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE postal_code END AS postal_code,
    CASE WHEN phone IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE phone END AS phone,
    CASE WHEN taxonomy_code IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE taxonomy_code END AS taxonomy_code,
    CASE WHEN last_updated IN ('', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'NaN', 'nan', '#N/A', '<NA>') THEN NULL ELSE last_updated END AS last_updated
  FROM seed_rows
), cleaned AS (
  SELECT
    regexp_replace(npi_number, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS npi_number,
    regexp_replace(organization_name, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS organization_name,
    nullif(regexp_replace(address, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS address,
    nullif(regexp_replace(city, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(state, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS state,
    nullif(regexp_replace(postal_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS postal_code,
    nullif(regexp_replace(phone, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS phone,
    nullif(regexp_replace(taxonomy_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS taxonomy_code,
    CAST(NULL AS VARCHAR) AS taxonomy_desc,
    CASE
      WHEN regexp_full_match(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d')
      WHEN regexp_full_match(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')
      WHEN regexp_full_match(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(regexp_replace(last_updated, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%SZ')
    END AS last_updated,
    false AS ingested
  FROM s
  WHERE npi_number IS NOT NULL AND organization_name IS NOT NULL
), chosen AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY npi_number ORDER BY last_updated DESC NULLS LAST, organization_name ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, postal_code ASC NULLS FIRST, phone ASC NULLS FIRST, taxonomy_code ASC NULLS FIRST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY npi_number) AS BIGINT) AS id, npi_number, organization_name, address, city,
  state, postal_code, phone, taxonomy_code, taxonomy_desc, last_updated, ingested
FROM chosen
