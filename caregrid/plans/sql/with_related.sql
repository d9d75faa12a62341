-- Filters through the organisation, campus, program hierarchy; orphans relate to nothing.
WITH camps AS (SELECT c.* FROM directory_campuses c WHERE c.org_id IN (SELECT id FROM directory_orgs)),
progs AS (SELECT p.* FROM directory_programs p WHERE p.campus_id IN (SELECT id FROM camps))
SELECT 'orgs_with_campus_in_hi_ak' AS case_name, o.id FROM directory_orgs o
  WHERE o.id IN (SELECT org_id FROM camps WHERE state IN ('HI', 'AK'))
UNION ALL SELECT 'orgs_with_methadone_program', o.id FROM directory_orgs o
  WHERE o.id IN (SELECT c.org_id FROM camps c JOIN progs p ON p.campus_id = c.id
                 JOIN term_links l ON l.owner_type = 'program' AND l.owner_id = p.id AND l.kind = 'mat_type'
                 WHERE l.term_id IN (SELECT term_id FROM vocab_terms WHERE kind = 'mat_type' AND display_name = 'Methadone'))
UNION ALL SELECT 'campuses_with_medical_detox_program', c.id FROM camps c
  WHERE c.id IN (SELECT campus_id FROM progs WHERE level_of_care_id IN
                 (SELECT term_id FROM vocab_terms WHERE kind = 'level_of_care' AND display_name = 'Medical detox'))
UNION ALL SELECT 'programs_of_ca_orgs', p.id FROM progs p
  WHERE p.campus_id IN (SELECT c.id FROM camps c JOIN directory_orgs o ON o.id = c.org_id WHERE o.state = 'CA')
