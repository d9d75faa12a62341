-- Entities accepting Medicaid or Bluewater Health Plan, directly or through the hierarchy.
WITH payers AS (SELECT term_id FROM vocab_terms WHERE kind = 'insurance_payer' AND display_name IN ('Medicaid', 'Bluewater Health Plan')),
links AS (SELECT DISTINCT owner_type, owner_id FROM term_links WHERE kind = 'insurance_payer' AND term_id IN (SELECT term_id FROM payers)),
camps AS (SELECT id, org_id FROM directory_campuses),
progs AS (SELECT p.id, p.campus_id, c.org_id FROM directory_programs p LEFT JOIN camps c ON c.id = p.campus_id),
org_d AS (SELECT id FROM directory_orgs WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'org')),
camp_d AS (SELECT id, org_id FROM camps WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'campus')),
prog_d AS (SELECT * FROM progs WHERE id IN (SELECT owner_id FROM links WHERE owner_type = 'program')),
acc_org AS (SELECT id FROM directory_orgs WHERE id IN (SELECT id FROM org_d UNION SELECT org_id FROM camp_d UNION SELECT org_id FROM prog_d)),
acc_camp AS (SELECT id FROM camp_d UNION SELECT id FROM camps WHERE org_id IN (SELECT id FROM org_d)
             UNION SELECT id FROM camps WHERE id IN (SELECT campus_id FROM prog_d)),
acc_prog AS (SELECT id FROM prog_d UNION SELECT id FROM progs WHERE campus_id IN (SELECT id FROM camp_d)
             UNION SELECT id FROM progs WHERE org_id IN (SELECT id FROM org_d))
SELECT 'org' AS entity_type, id FROM acc_org UNION ALL SELECT 'campus', id FROM acc_camp UNION ALL SELECT 'program', id FROM acc_prog
