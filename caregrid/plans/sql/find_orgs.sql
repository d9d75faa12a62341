-- Organisation search combining text, range, flag, place, facet, hierarchy and acceptance filters.
WITH payers AS (SELECT term_id FROM vocab_terms WHERE kind = 'insurance_payer' AND display_name IN ('Medicaid')),
links AS (SELECT DISTINCT owner_type, owner_id FROM term_links WHERE kind = 'insurance_payer' AND term_id IN (SELECT term_id FROM payers)),
camps AS (SELECT id, org_id FROM directory_campuses WHERE org_id IN (SELECT id FROM directory_orgs)),
progs AS (SELECT p.id, p.campus_id, c.org_id FROM directory_programs p JOIN camps c ON c.id = p.campus_id),
org_d AS (SELECT id FROM directory_orgs WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'org')),
camp_d AS (SELECT id, org_id FROM camps WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'campus')),
prog_d AS (SELECT * FROM progs WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'program')),
acc_org AS (SELECT id FROM org_d UNION SELECT org_id FROM camp_d UNION SELECT org_id FROM prog_d),
acc_camp AS (SELECT id FROM camp_d UNION SELECT id FROM camps WHERE org_id IN (SELECT id FROM org_d)
             UNION SELECT campus_id FROM prog_d),
acc_prog AS (SELECT id FROM prog_d UNION SELECT id FROM progs WHERE campus_id IN (SELECT id FROM camp_d)
             UNION SELECT id FROM progs WHERE org_id IN (SELECT id FROM org_d)),
amen AS (SELECT term_id FROM vocab_terms WHERE kind = 'amenity' ORDER BY term_id LIMIT 2),
hits AS (
  SELECT o.* FROM directory_orgs o
  WHERE o.state IN ('CA', 'TX')
    AND (contains(lower(o.name), lower('recovery')) OR contains(lower(legal_name), lower('recovery')) OR contains(lower(slug), lower('recovery')) OR contains(lower(description), lower('recovery')) OR contains(lower(city), lower('recovery')) OR contains(lower(state), lower('recovery')) OR contains(lower(npi_number), lower('recovery')))
    AND o.year_founded BETWEEN 1980 AND 2010 AND o.is_non_profit = true
    AND o.id IN (SELECT owner_id FROM term_links WHERE owner_type = 'org' AND kind = 'amenity' AND term_id IN (SELECT term_id FROM amen))
    AND o.id IN (SELECT org_id FROM directory_campuses WHERE state IN ('CA'))
    AND o.id IN (SELECT id FROM acc_org)
)
SELECT id, slug, name, state, year_founded, is_non_profit FROM hits ORDER BY id LIMIT 50 OFFSET 5
