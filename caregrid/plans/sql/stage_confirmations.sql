-- The latest saved confirmation per NPI with its artifact name.
WITH staged AS (
  SELECT npi, output_id, produced_at, payload,
         'rehab_confirmation_' || regexp_replace(npi, '[^\p{L}\p{N}._-]', '_', 'g') || '.json' AS artifact_name
  FROM confirmation_outputs
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY produced_at DESC, output_id DESC) = 1
)
SELECT * FROM staged
