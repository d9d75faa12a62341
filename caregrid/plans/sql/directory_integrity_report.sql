-- Orphan rows and broken references across the directory tables.
SELECT DISTINCT * FROM (
  SELECT 'orphan_campus' AS problem, 'directory_campuses' AS table_name, id AS row_ref FROM directory_campuses
    WHERE org_id NOT IN (SELECT id FROM directory_orgs) OR org_id IS NULL
  UNION ALL SELECT 'orphan_program', 'directory_programs', id FROM directory_programs
    WHERE campus_id NOT IN (SELECT id FROM directory_campuses) OR campus_id IS NULL
  UNION ALL SELECT 'orphan_link', 'term_links', owner_id || '|' || kind || '|' || CAST(term_id AS VARCHAR) FROM term_links l
    WHERE NOT ((owner_type = 'org' AND owner_id IN (SELECT id FROM directory_orgs))
            OR (owner_type = 'campus' AND owner_id IN (SELECT id FROM directory_campuses))
            OR (owner_type = 'program' AND owner_id IN (SELECT id FROM directory_programs)))
  UNION ALL SELECT 'unknown_term', 'term_links', owner_id || '|' || kind || '|' || CAST(term_id AS VARCHAR) FROM term_links WHERE term_id NOT IN (SELECT term_id FROM vocab_terms)
  UNION ALL SELECT 'wrong_kind', 'term_links', owner_id || '|' || kind || '|' || CAST(term_id AS VARCHAR) FROM term_links l
    WHERE EXISTS (SELECT 1 FROM vocab_terms v WHERE v.term_id = l.term_id AND v.kind IS DISTINCT FROM l.kind)
  UNION ALL SELECT 'duplicate_link', 'term_links', owner_id || '|' || kind || '|' || CAST(term_id AS VARCHAR) FROM (SELECT *, count(*) AS n FROM term_links GROUP BY ALL) WHERE n > 1
  UNION ALL SELECT 'bad_stay', 'directory_programs', id FROM directory_programs
    WHERE min_stay_days IS NOT NULL AND max_stay_days IS NOT NULL AND typical_stay_days IS NOT NULL
      AND (typical_stay_days < min_stay_days OR typical_stay_days > max_stay_days)
)
