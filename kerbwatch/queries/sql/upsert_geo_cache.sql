-- The road-attribute cache with the earliest usable lookup of each spot that it lacked.
WITH usable AS (
    SELECT *,
        (round_even(latitude * 1e4, 0) / 1e4 + 0)::VARCHAR || '_'
            || (round_even(longitude * 1e4, 0) / 1e4 + 0)::VARCHAR AS geo_key
    FROM geo_lookups
    WHERE answer IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT *, 'cache' AS origin, NULL::BIGINT AS lookup_id FROM geo_cache
UNION ALL
SELECT geo_key, answer.road_class, answer.nearby_poi_type, answer.poi_distance_m,
    'lookup', lookup_id
FROM usable ANTI JOIN geo_cache USING (geo_key)
QUALIFY row_number() OVER (PARTITION BY geo_key ORDER BY fetched_at, lookup_id) = 1
