-- Organisations by literal string conditions on their name.
SELECT 'contains_recovery' AS case_name, id, name FROM directory_orgs WHERE contains(name, 'Recovery')
UNION ALL SELECT 'starts_with_harbor_insensitive', id, name FROM directory_orgs WHERE starts_with(lower(name), 'harbor')
UNION ALL SELECT 'ends_with_inc', id, name FROM directory_orgs WHERE ends_with(name, 'Inc.')
UNION ALL SELECT 'equals_cedar_behavioral_health', id, name FROM directory_orgs WHERE name = 'Cedar Behavioral Health'
UNION ALL SELECT 'in_two_names', id, name FROM directory_orgs WHERE name IN ('Juniper Sober Living', 'Beacon Clinic, LLC')
