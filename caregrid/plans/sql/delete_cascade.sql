-- Rows removed by the feed's deletes, with descendants and owned links.
WITH req AS (SELECT DISTINCT entity, target_id AS id FROM directory_changes WHERE op = 'delete'),
o AS (SELECT id FROM directory_orgs WHERE id IN (SELECT id FROM req WHERE entity = 'org')),
c AS (SELECT id, bool_or(r) AS requested FROM (
        SELECT id, true AS r FROM directory_campuses WHERE id IN (SELECT id FROM req WHERE entity = 'campus')
        UNION ALL SELECT id, false FROM directory_campuses WHERE org_id IN (SELECT id FROM o)) GROUP BY id),
p AS (SELECT id, bool_or(r) AS requested FROM (
        SELECT id, true AS r FROM directory_programs WHERE id IN (SELECT id FROM req WHERE entity = 'program')
        UNION ALL SELECT id, false FROM directory_programs WHERE campus_id IN (SELECT id FROM c)) GROUP BY id)
SELECT 'org' AS removed_type, id AS removed_ref, true AS requested FROM o
UNION ALL SELECT 'campus', id, requested FROM c
UNION ALL SELECT 'program', id, requested FROM p
UNION ALL SELECT DISTINCT 'link', owner_id || '|' || kind || '|' || CAST(term_id AS VARCHAR), false FROM term_links
  WHERE (owner_type = 'org' AND owner_id IN (SELECT id FROM o)) OR (owner_type = 'campus' AND owner_id IN (SELECT id FROM c))
     OR (owner_type = 'program' AND owner_id IN (SELECT id FROM p))
