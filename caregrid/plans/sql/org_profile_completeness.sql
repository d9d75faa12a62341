-- Filled profile fields and relation counts per organisation.
WITH m AS (
  SELECT id, name, state, list_filter([
      CASE WHEN coalesce(length(regexp_replace(CAST(legal_name AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'legal_name' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(npi_number AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'npi_number' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(description AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'description' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(website_url AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'website_url' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(main_phone AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'main_phone' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(year_founded AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'year_founded' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(full_private_price AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'full_private_price' END,
      CASE WHEN coalesce(length(regexp_replace(CAST(is_non_profit AS VARCHAR), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')) > 0, false) THEN NULL ELSE 'is_non_profit' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM directory_orgs
),
c AS (SELECT org_id AS id, count(*) AS campuses FROM directory_campuses GROUP BY org_id),
p AS (SELECT c.org_id AS id, count(*) AS programs FROM directory_programs p
      JOIN directory_campuses c ON c.id = p.campus_id GROUP BY c.org_id),
t AS (SELECT owner_id AS id, count(DISTINCT (kind, term_id)) AS linked_terms FROM term_links
      WHERE owner_type = 'org' GROUP BY owner_id)
SELECT m.id, m.name, m.state,
  CAST(8 - len(missing_fields) AS INTEGER) AS filled_fields,
  round((8 - len(missing_fields)) / 8.0, 4) AS completeness,
  missing_fields,
  CAST(coalesce(c.campuses, 0) AS INTEGER) AS campuses,
  CAST(coalesce(p.programs, 0) AS INTEGER) AS programs,
  CAST(coalesce(t.linked_terms, 0) AS INTEGER) AS linked_terms
FROM m LEFT JOIN c ON c.id = m.id LEFT JOIN p ON p.id = m.id LEFT JOIN t ON t.id = m.id
