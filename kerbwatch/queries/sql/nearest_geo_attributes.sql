-- Each hotspot with the closest cached spot within 500 metres.
WITH spots AS (
    SELECT *,
        try_cast(split_part(geo_key, '_', 1) AS DOUBLE) AS latitude,
        try_cast(split_part(geo_key, '_', 2) AS DOUBLE) AS longitude
    FROM geo_cache
    WHERE regexp_full_match(geo_key, '-?\d+\.\d+_-?\d+\.\d+')
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
), closest AS (
    SELECT a.cluster_id, b.*,
        12742e3 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS metres
    FROM hotspot_profiles a
    JOIN spots b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE metres <= 500
    QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY metres, b.geo_key) = 1
)
SELECT cluster_id, top_junction, geo_key, round_even(metres, 0)::INT AS offset_m,
    if(geo_key IS NULL, 'local', road_class) AS road_class,
    if(geo_key IS NULL, 'none', nearby_poi_type) AS nearby_poi_type,
    if(geo_key IS NULL, 500, poi_distance_m) AS poi_distance_m
FROM hotspot_profiles LEFT JOIN closest USING (cluster_id)
