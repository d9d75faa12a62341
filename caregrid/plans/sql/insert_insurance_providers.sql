-- The payer-code list with its new rows; new ids follow the order in which the rows landed.
WITH listed AS (
  SELECT * FROM insurance_providers WHERE id IS NOT NULL AND payer_code IS NOT NULL AND payer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payer_code ORDER BY row_id) = 1
), fresh AS (
  SELECT * FROM insurance_providers
  WHERE payer_code IS NOT NULL AND payer_name IS NOT NULL AND payer_code NOT IN (SELECT payer_code FROM listed)
  QUALIFY row_number() OVER (PARTITION BY payer_code ORDER BY row_id) = 1
)
SELECT id, payer_code, payer_name, type, eligibility, 'existing' AS outcome FROM listed
UNION ALL
SELECT coalesce((SELECT max(id) FROM insurance_providers), 0) + row_number() OVER (ORDER BY row_id),
  payer_code, payer_name, type, eligibility, 'inserted' FROM fresh
