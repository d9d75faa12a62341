-- Campuses within a great-circle distance of three points.
SELECT 'new_york_50km' AS case_name, id, d AS distance_km FROM (SELECT id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(40.7)) / 2), 2) + cos(radians(40.7)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-74.0)) / 2), 2))))) AS d FROM directory_campuses WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE d <= 50.0
UNION ALL SELECT 'antimeridian_100km' AS case_name, id, d AS distance_km FROM (SELECT id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(52.0)) / 2), 2) + cos(radians(52.0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(179.99)) / 2), 2))))) AS d FROM directory_campuses WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE d <= 100.0
UNION ALL SELECT 'miami_0km' AS case_name, id, d AS distance_km FROM (SELECT id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(25.0)) / 2), 2) + cos(radians(25.0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-80.0)) / 2), 2))))) AS d FROM directory_campuses WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE d <= 0.0
