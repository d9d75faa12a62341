-- Campuses with their organisation, programs, terms and owned content nested inside.
WITH terms AS (
  SELECT owner_id, list({'kind': kind, 'term_id': term_id, 'slug': slug, 'display_name': display_name} ORDER BY kind, term_id) AS terms
  FROM (SELECT DISTINCT l.owner_id, t.kind, t.term_id, t.slug, t.display_name
        FROM term_links l JOIN vocab_terms t USING (term_id) WHERE l.owner_type = 'campus')
  GROUP BY owner_id
), content AS (
  SELECT owner_id, list({'content_id': content_id, 'kind': kind, 'title': title, 'text': text, 'rating': rating} ORDER BY content_id) AS content
  FROM owned_content WHERE owner_type = 'campus' GROUP BY owner_id
), programs AS (
  SELECT campus_id, list({'id': id, 'name': name, 'level_of_care_id': level_of_care_id} ORDER BY id) AS programs
  FROM directory_programs GROUP BY campus_id
)
SELECT c.id, c.name, c.city, c.state,
  CASE WHEN o.id IS NOT NULL THEN {'id': o.id, 'slug': o.slug, 'name': o.name} END AS org,
  coalesce(p.programs, []) AS programs, coalesce(t.terms, []) AS terms, coalesce(k.content, []) AS content
FROM directory_campuses c LEFT JOIN directory_orgs o ON o.id = c.org_id LEFT JOIN programs p ON p.campus_id = c.id
LEFT JOIN terms t ON t.owner_id = c.id LEFT JOIN content k ON k.owner_id = c.id
