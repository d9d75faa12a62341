-- Organisations linked to listed terms of one vocabulary kind, each once.
SELECT 'accreditation_any' AS case_name, o.id FROM directory_orgs o
  WHERE EXISTS (SELECT 1 FROM term_links l WHERE l.owner_type = 'org' AND l.owner_id = o.id AND l.kind = 'accreditation'
                AND l.term_id IN (SELECT term_id FROM vocab_terms WHERE kind = 'accreditation'))
UNION ALL SELECT 'language_spanish', o.id FROM directory_orgs o
  WHERE EXISTS (SELECT 1 FROM term_links l WHERE l.owner_type = 'org' AND l.owner_id = o.id AND l.kind = 'language'
                AND l.term_id IN (SELECT term_id FROM vocab_terms WHERE kind = 'language' AND display_name = 'Spanish'))
UNION ALL SELECT 'amenity_empty_list', id FROM directory_orgs
