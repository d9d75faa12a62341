-- Campus search with beds, flag, primary term, facet, program facet and radius filters.
WITH tiers AS (SELECT term_id FROM vocab_terms WHERE kind = 'luxury_tier' AND display_name IN ('Premium', 'Luxury')),
spanish AS (SELECT term_id FROM vocab_terms WHERE kind = 'language' AND display_name = 'Spanish'),
resi AS (SELECT term_id FROM vocab_terms WHERE kind = 'level_of_care' AND display_name = 'Residential'),
hits AS (
  SELECT c.*, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(c.latitude) - radians(34.0)) / 2), 2) + cos(radians(34.0)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(-118.0)) / 2), 2))))) AS distance_km
  FROM directory_campuses c
  WHERE c.beds_total BETWEEN 20 AND 120 AND c.has_onsite_md = true
    AND c.primary_luxury_tier_id IN (SELECT term_id FROM tiers)
    AND c.id IN (SELECT owner_id FROM term_links WHERE owner_type = 'campus' AND kind = 'language' AND term_id IN (SELECT term_id FROM spanish))
    AND c.id IN (SELECT campus_id FROM directory_programs WHERE level_of_care_id IN (SELECT term_id FROM resi)
                 OR id IN (SELECT owner_id FROM term_links WHERE owner_type = 'program' AND kind = 'level_of_care'
                           AND term_id IN (SELECT term_id FROM resi)))
    AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
)
SELECT id, org_id, state, beds_total, has_onsite_md, distance_km FROM hits WHERE distance_km <= 800.0
ORDER BY id LIMIT 100 OFFSET 0
