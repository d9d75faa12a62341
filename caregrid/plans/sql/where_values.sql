-- Entities by boolean equality and list membership.
WITH first_codes AS (SELECT postal_code FROM directory_campuses ORDER BY id LIMIT 100)
SELECT 'campus_no_walk_ins' AS case_name, id FROM directory_campuses WHERE accepts_walk_ins = false
UNION ALL SELECT 'campus_state_and_postal_code', id FROM directory_campuses
  WHERE state IN ('NY', 'NJ', 'PR') AND postal_code IN (SELECT postal_code FROM first_codes)
UNION ALL SELECT 'program_waitlist_long', id FROM directory_programs WHERE waitlist_category IN ('LONG')
