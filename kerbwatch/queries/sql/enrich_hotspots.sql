-- Hotspots with the road attributes cached for their centroid.
WITH keyed AS (
    SELECT *,
        (round_even(centroid_lat * 1e4, 0) / 1e4 + 0)::VARCHAR || '_'
            || (round_even(centroid_lon * 1e4, 0) / 1e4 + 0)::VARCHAR AS geo_key
    FROM detect_hotspots
), looked_up AS (
    SELECT h.*, c.geo_key IS NOT NULL AS geo_matched,
        if(geo_matched, c.road_class, 'local') AS road_class,
        if(geo_matched, c.nearby_poi_type, 'none') AS nearby_poi_type,
        1 / (1 + if(poi_distance_m >= 0 AND NOT isnan(poi_distance_m), poi_distance_m, 500)) AS x
    FROM keyed h LEFT JOIN geo_cache c ON c.geo_key = h.geo_key
)
SELECT * EXCLUDE (nearby_poi_type, x),
    CASE road_class
        WHEN 'local' THEN 0.9 WHEN 'collector' THEN 0.6
        WHEN 'sub_arterial' THEN 0.45 WHEN 'arterial' THEN 0.3 ELSE 0.5
    END::DOUBLE AS road_capacity_loss_factor,
    nearby_poi_type,
    coalesce(round_even(
        (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) * 1000, 0) / 1000, 0)
        AS choke_proximity_score
FROM looked_up
