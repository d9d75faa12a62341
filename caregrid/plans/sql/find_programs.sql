-- Program search on name, stay length, flags, waitlist, substance and parent organisation.
WITH opioids AS (SELECT term_id FROM vocab_terms WHERE kind = 'substance' AND display_name = 'Opioids'),
first_orgs AS (SELECT org_id FROM directory_campuses ORDER BY id LIMIT 500),
hits AS (
  SELECT p.* FROM directory_programs p
  WHERE contains(lower(p.name), 'outpatient') AND p.typical_stay_days BETWEEN 10 AND 45 AND p.is_mat_program = true
    AND p.waitlist_category IN ('NONE', 'SHORT')
    AND p.id IN (SELECT owner_id FROM term_links WHERE owner_type = 'program' AND kind = 'substance' AND term_id IN (SELECT term_id FROM opioids))
    AND p.campus_id IN (SELECT id FROM directory_campuses WHERE org_id IN (SELECT org_id FROM first_orgs))
)
SELECT id, campus_id, name, typical_stay_days, is_mat_program, waitlist_category FROM hits ORDER BY id LIMIT 25 OFFSET 10
