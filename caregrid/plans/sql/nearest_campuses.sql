-- The five nearest other campuses of every organisation's first located campus (brute force).
WITH located AS (SELECT * FROM directory_campuses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
probes AS (SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY id) = 1),
pairs AS (
  SELECT p.id AS probe_id, c.id AS neighbor_id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(c.latitude) - radians(p.latitude)) / 2), 2) + cos(radians(p.latitude)) * cos(radians(c.latitude)) * pow(sin((radians(c.longitude) - radians(p.longitude)) / 2), 2))))) AS distance_km
  FROM probes p JOIN located c ON c.id <> p.id
)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance_km, neighbor_id) AS rank FROM pairs
) WHERE rank <= 5
