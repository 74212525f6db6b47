-- Located tickets by the road attributes of their own spot.
WITH keyed AS (
    SELECT hour, violation_severity_score,
        (round_even(latitude * 1e4, 0) / 1e4 + 0)::VARCHAR || '_'
            || (round_even(longitude * 1e4, 0) / 1e4 + 0)::VARCHAR AS spot
    FROM located_violations
)
SELECT geo_key IS NOT NULL AS geo_matched,
    if(geo_key IS NULL, 'local', road_class) AS road_class,
    if(geo_key IS NULL, 'none', nearby_poi_type) AS nearby_poi_type,
    count(*) AS violations,
    count(*) FILTER (hour IN (8, 9, 10, 17, 18, 19, 20)) AS peak_violations,
    avg(violation_severity_score) AS severity_avg
FROM keyed LEFT JOIN geo_cache ON geo_key = spot
GROUP BY 1, 2, 3
