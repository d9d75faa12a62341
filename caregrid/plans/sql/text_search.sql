-- Case-insensitive substring search over organisations and campuses.
SELECT 'detox' AS term, 'org' AS entity_type, id FROM directory_orgs WHERE contains(lower(name), lower('detox')) OR contains(lower(legal_name), lower('detox')) OR contains(lower(slug), lower('detox')) OR contains(lower(description), lower('detox')) OR contains(lower(city), lower('detox')) OR contains(lower(state), lower('detox')) OR contains(lower(npi_number), lower('detox'))
UNION ALL SELECT 'detox', 'campus', id FROM directory_campuses WHERE contains(lower(name), lower('detox')) OR contains(lower(slug), lower('detox')) OR contains(lower(city), lower('detox')) OR contains(lower(state), lower('detox'))
UNION ALL SELECT 'ÉLAN' AS term, 'org' AS entity_type, id FROM directory_orgs WHERE contains(lower(name), lower('ÉLAN')) OR contains(lower(legal_name), lower('ÉLAN')) OR contains(lower(slug), lower('ÉLAN')) OR contains(lower(description), lower('ÉLAN')) OR contains(lower(city), lower('ÉLAN')) OR contains(lower(state), lower('ÉLAN')) OR contains(lower(npi_number), lower('ÉLAN'))
UNION ALL SELECT 'ÉLAN', 'campus', id FROM directory_campuses WHERE contains(lower(name), lower('ÉLAN')) OR contains(lower(slug), lower('ÉLAN')) OR contains(lower(city), lower('ÉLAN')) OR contains(lower(state), lower('ÉLAN'))
UNION ALL SELECT 'ville' AS term, 'org' AS entity_type, id FROM directory_orgs WHERE contains(lower(name), lower('ville')) OR contains(lower(legal_name), lower('ville')) OR contains(lower(slug), lower('ville')) OR contains(lower(description), lower('ville')) OR contains(lower(city), lower('ville')) OR contains(lower(state), lower('ville')) OR contains(lower(npi_number), lower('ville'))
UNION ALL SELECT 'ville', 'campus', id FROM directory_campuses WHERE contains(lower(name), lower('ville')) OR contains(lower(slug), lower('ville')) OR contains(lower(city), lower('ville')) OR contains(lower(state), lower('ville'))
