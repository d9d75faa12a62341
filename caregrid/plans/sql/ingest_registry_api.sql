-- Registry API results to one prospect per NPI with consecutive ids in NPI order.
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
, results AS (
  SELECT description, skip, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS pos
  FROM accepted
), picked AS (
  SELECT *,
    coalesce(list_filter(r.taxonomies, lambda t: t."primary")[1], r.taxonomies[1]) AS tax,
    coalesce(list_filter(r.addresses, lambda a: a.address_purpose = 'LOCATION')[1], r.addresses[1]) AS addr
  FROM results
), normalized AS (
  SELECT description, skip, CAST(pos AS INTEGER) AS pos, fetched_at,
    r.number AS npi_number,
    CASE WHEN r.basic.organization_name IS NULL OR r.basic.organization_name = '' THEN r.basic.name
         ELSE r.basic.organization_name END AS organization_name,
    coalesce(addr.address_1, '') AS address, coalesce(addr.city, '') AS city, coalesce(addr.state, '') AS state,
    coalesce(addr.postal_code, '') AS postal_code, coalesce(addr.telephone_number, '') AS phone,
    tax.code AS taxonomy_code, tax."desc" AS taxonomy_desc,
    nullif(regexp_replace(coalesce(r.basic.authorized_official_first_name, '') || ' ' ||
                          coalesce(r.basic.authorized_official_last_name, ''),
                          '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS authorized_official,
    r.basic.last_updated AS last_updated
  FROM picked
)
, typed AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(last_updated, '%Y-%m-%d') END AS last_ts
  FROM normalized
  WHERE npi_number IS NOT NULL AND npi_number <> '' AND organization_name IS NOT NULL AND organization_name <> ''
), chosen AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY npi_number ORDER BY last_ts DESC NULLS LAST, fetched_at DESC,
                             description, skip, pos) = 1
)
SELECT CAST(row_number() OVER (ORDER BY npi_number) AS BIGINT) AS id, npi_number, organization_name, address,
  city, state, postal_code, phone, taxonomy_code, taxonomy_desc, last_ts AS last_updated, false AS ingested
FROM chosen
