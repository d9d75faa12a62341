-- Campuses accepting each payer per state (directly, via organisation or via a program).
WITH pay AS (SELECT owner_type, owner_id, term_id, network_status = 'IN_NETWORK' AS net FROM term_links
             WHERE kind = 'insurance_payer' AND term_id IN (SELECT term_id FROM vocab_terms)),
per AS (
  SELECT owner_id AS campus_id, term_id, net FROM pay WHERE owner_type = 'campus'
  UNION ALL SELECT c.id, p.term_id, p.net FROM pay p JOIN directory_campuses c ON p.owner_type = 'org' AND c.org_id = p.owner_id
  UNION ALL SELECT g.campus_id, p.term_id, p.net FROM pay p JOIN directory_programs g ON p.owner_type = 'program' AND g.id = p.owner_id
), agg AS (SELECT campus_id, term_id, bool_or(coalesce(net, false)) AS net FROM per GROUP BY ALL)
SELECT c.state, a.term_id, count(*) AS campuses, count(*) FILTER (WHERE a.net) AS in_network
FROM agg a JOIN directory_campuses c ON c.id = a.campus_id GROUP BY c.state, a.term_id
