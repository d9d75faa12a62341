-- Raw registry rows projected to the provider fields, official named, values clipped.
SELECT
  substring(nullif(npi, ''), 1, 10) AS npi_number,
  nullif(org_name, '') AS organization_name,
  nullif(mail_address_1, '') AS address,
  substring(nullif(mail_city, ''), 1, 255) AS city,
  substring(nullif(mail_state, ''), 1, 255) AS state,
  substring(nullif(mail_postal_code, ''), 1, 255) AS postal_code,
  substring(nullif(mail_phone, ''), 1, 255) AS phone,
  substring(nullif(taxonomy_code_1, ''), 1, 255) AS taxonomy_code,
  nullif(taxonomy_group_1, '') AS taxonomy_desc,
  nullif(concat_ws(' ',
    nullif(regexp_replace(official_first, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), ''),
    nullif(regexp_replace(official_middle, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), ''),
    nullif(regexp_replace(official_last, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '')), '') AS authorized_official,
  nullif(last_update_date, '') AS last_updated
FROM registry_rows
