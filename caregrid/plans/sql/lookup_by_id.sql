-- Every entity named by an upsert change, with whether it exists.
WITH req AS (SELECT DISTINCT entity, target_id AS id FROM directory_changes WHERE op = 'upsert' AND target_id IS NOT NULL)
SELECT entity, id,
  CASE entity WHEN 'org' THEN id IN (SELECT id FROM directory_orgs)
              WHEN 'campus' THEN id IN (SELECT id FROM directory_campuses)
              WHEN 'program' THEN id IN (SELECT id FROM directory_programs) ELSE false END AS found
FROM req
