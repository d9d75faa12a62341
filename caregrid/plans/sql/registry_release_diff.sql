-- Facility NPIs added or changed in each registry release after the first.
WITH rows AS (
  SELECT DISTINCT * FROM registry_rows WHERE (taxonomy_code_1 IN ('324500000X', '3245S0500X') OR taxonomy_code_2 IN ('324500000X', '3245S0500X') OR taxonomy_code_3 IN ('324500000X', '3245S0500X') OR taxonomy_code_4 IN ('324500000X', '3245S0500X') OR taxonomy_code_5 IN ('324500000X', '3245S0500X') OR taxonomy_code_6 IN ('324500000X', '3245S0500X') OR taxonomy_code_7 IN ('324500000X', '3245S0500X') OR taxonomy_code_8 IN ('324500000X', '3245S0500X') OR taxonomy_code_9 IN ('324500000X', '3245S0500X') OR taxonomy_code_10 IN ('324500000X', '3245S0500X') OR taxonomy_code_11 IN ('324500000X', '3245S0500X') OR taxonomy_code_12 IN ('324500000X', '3245S0500X') OR taxonomy_code_13 IN ('324500000X', '3245S0500X') OR taxonomy_code_14 IN ('324500000X', '3245S0500X') OR taxonomy_code_15 IN ('324500000X', '3245S0500X')) AND npi IS NOT NULL
), states AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY release_file, npi ORDER BY org_name ASC NULLS FIRST, mail_phone ASC NULLS FIRST, mail_address_1 ASC NULLS FIRST, npi ASC NULLS FIRST, entity_type_code ASC NULLS FIRST, official_first ASC NULLS FIRST, official_middle ASC NULLS FIRST, official_last ASC NULLS FIRST, mail_city ASC NULLS FIRST, mail_state ASC NULLS FIRST, mail_postal_code ASC NULLS FIRST, taxonomy_code_1 ASC NULLS FIRST, taxonomy_code_2 ASC NULLS FIRST, taxonomy_code_3 ASC NULLS FIRST, taxonomy_code_4 ASC NULLS FIRST, taxonomy_code_5 ASC NULLS FIRST, taxonomy_code_6 ASC NULLS FIRST, taxonomy_code_7 ASC NULLS FIRST, taxonomy_code_8 ASC NULLS FIRST, taxonomy_code_9 ASC NULLS FIRST, taxonomy_code_10 ASC NULLS FIRST, taxonomy_code_11 ASC NULLS FIRST, taxonomy_code_12 ASC NULLS FIRST, taxonomy_code_13 ASC NULLS FIRST, taxonomy_code_14 ASC NULLS FIRST, taxonomy_code_15 ASC NULLS FIRST, taxonomy_group_1 ASC NULLS FIRST, last_update_date ASC NULLS FIRST) = 1
), withprev AS (
  SELECT release_file, npi, struct_pack(npi := npi, entity_type_code := entity_type_code, org_name := org_name, official_first := official_first, official_middle := official_middle, official_last := official_last, mail_address_1 := mail_address_1, mail_city := mail_city, mail_state := mail_state, mail_postal_code := mail_postal_code, mail_phone := mail_phone, taxonomy_code_1 := taxonomy_code_1, taxonomy_code_2 := taxonomy_code_2, taxonomy_code_3 := taxonomy_code_3, taxonomy_code_4 := taxonomy_code_4, taxonomy_code_5 := taxonomy_code_5, taxonomy_code_6 := taxonomy_code_6, taxonomy_code_7 := taxonomy_code_7, taxonomy_code_8 := taxonomy_code_8, taxonomy_code_9 := taxonomy_code_9, taxonomy_code_10 := taxonomy_code_10, taxonomy_code_11 := taxonomy_code_11, taxonomy_code_12 := taxonomy_code_12, taxonomy_code_13 := taxonomy_code_13, taxonomy_code_14 := taxonomy_code_14, taxonomy_code_15 := taxonomy_code_15, taxonomy_group_1 := taxonomy_group_1, last_update_date := last_update_date) AS s,
         lag(struct_pack(npi := npi, entity_type_code := entity_type_code, org_name := org_name, official_first := official_first, official_middle := official_middle, official_last := official_last, mail_address_1 := mail_address_1, mail_city := mail_city, mail_state := mail_state, mail_postal_code := mail_postal_code, mail_phone := mail_phone, taxonomy_code_1 := taxonomy_code_1, taxonomy_code_2 := taxonomy_code_2, taxonomy_code_3 := taxonomy_code_3, taxonomy_code_4 := taxonomy_code_4, taxonomy_code_5 := taxonomy_code_5, taxonomy_code_6 := taxonomy_code_6, taxonomy_code_7 := taxonomy_code_7, taxonomy_code_8 := taxonomy_code_8, taxonomy_code_9 := taxonomy_code_9, taxonomy_code_10 := taxonomy_code_10, taxonomy_code_11 := taxonomy_code_11, taxonomy_code_12 := taxonomy_code_12, taxonomy_code_13 := taxonomy_code_13, taxonomy_code_14 := taxonomy_code_14, taxonomy_code_15 := taxonomy_code_15, taxonomy_group_1 := taxonomy_group_1, last_update_date := last_update_date)) OVER (PARTITION BY npi ORDER BY release_file) AS p
  FROM states
), first_release AS (
  SELECT min(release_file) AS f FROM rows
)
SELECT release_file, npi, status FROM (
  SELECT release_file, npi,
    CASE WHEN p IS NULL THEN 'added' WHEN p.npi IS DISTINCT FROM s.npi OR p.entity_type_code IS DISTINCT FROM s.entity_type_code OR p.org_name IS DISTINCT FROM s.org_name OR p.official_first IS DISTINCT FROM s.official_first OR p.official_middle IS DISTINCT FROM s.official_middle OR p.official_last IS DISTINCT FROM s.official_last OR p.mail_address_1 IS DISTINCT FROM s.mail_address_1 OR p.mail_city IS DISTINCT FROM s.mail_city OR p.mail_state IS DISTINCT FROM s.mail_state OR p.mail_postal_code IS DISTINCT FROM s.mail_postal_code OR p.mail_phone IS DISTINCT FROM s.mail_phone OR p.taxonomy_code_1 IS DISTINCT FROM s.taxonomy_code_1 OR p.taxonomy_code_2 IS DISTINCT FROM s.taxonomy_code_2 OR p.taxonomy_code_3 IS DISTINCT FROM s.taxonomy_code_3 OR p.taxonomy_code_4 IS DISTINCT FROM s.taxonomy_code_4 OR p.taxonomy_code_5 IS DISTINCT FROM s.taxonomy_code_5 OR p.taxonomy_code_6 IS DISTINCT FROM s.taxonomy_code_6 OR p.taxonomy_code_7 IS DISTINCT FROM s.taxonomy_code_7 OR p.taxonomy_code_8 IS DISTINCT FROM s.taxonomy_code_8 OR p.taxonomy_code_9 IS DISTINCT FROM s.taxonomy_code_9 OR p.taxonomy_code_10 IS DISTINCT FROM s.taxonomy_code_10 OR p.taxonomy_code_11 IS DISTINCT FROM s.taxonomy_code_11 OR p.taxonomy_code_12 IS DISTINCT FROM s.taxonomy_code_12 OR p.taxonomy_code_13 IS DISTINCT FROM s.taxonomy_code_13 OR p.taxonomy_code_14 IS DISTINCT FROM s.taxonomy_code_14 OR p.taxonomy_code_15 IS DISTINCT FROM s.taxonomy_code_15 OR p.taxonomy_group_1 IS DISTINCT FROM s.taxonomy_group_1 OR p.last_update_date IS DISTINCT FROM s.last_update_date THEN 'changed' END AS status
  FROM withprev, first_release
  WHERE release_file > f
) WHERE status IS NOT NULL
