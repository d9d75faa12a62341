-- Programs with their level of care, campus, organisation, terms and owned content nested inside.
WITH terms AS (
  SELECT owner_id, list({'kind': kind, 'term_id': term_id, 'slug': slug, 'display_name': display_name} ORDER BY kind, term_id) AS terms
  FROM (SELECT DISTINCT l.owner_id, t.kind, t.term_id, t.slug, t.display_name
        FROM term_links l JOIN vocab_terms t USING (term_id) WHERE l.owner_type = 'program')
  GROUP BY owner_id
), content AS (
  SELECT owner_id, list({'content_id': content_id, 'kind': kind, 'title': title, 'text': text, 'rating': rating} ORDER BY content_id) AS content
  FROM owned_content WHERE owner_type = 'program' GROUP BY owner_id
)
SELECT p.id, p.name, v.display_name AS level_of_care,
  CASE WHEN c.id IS NOT NULL THEN {'id': c.id, 'slug': c.slug, 'name': c.name, 'city': c.city, 'state': c.state} END AS campus,
  CASE WHEN o.id IS NOT NULL THEN {'id': o.id, 'slug': o.slug, 'name': o.name} END AS org,
  coalesce(t.terms, []) AS terms, coalesce(k.content, []) AS content
FROM directory_programs p LEFT JOIN vocab_terms v ON v.term_id = p.level_of_care_id
LEFT JOIN directory_campuses c ON c.id = p.campus_id LEFT JOIN directory_orgs o ON o.id = c.org_id
LEFT JOIN terms t ON t.owner_id = p.id LEFT JOIN content k ON k.owner_id = p.id
