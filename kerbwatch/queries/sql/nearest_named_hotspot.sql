-- Each unnamed location with the closest named hotspot within 500 metres.
WITH closest AS (
    SELECT a.point, b.top_junction,
        12742e3 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS metres
    FROM unnamed_points a
    JOIN hotspot_profiles b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE b.place.cluster_no < 0 AND metres <= 500
    QUALIFY row_number() OVER (PARTITION BY a.point ORDER BY metres, b.top_junction) = 1
)
SELECT latitude, longitude, row_count,
    top_junction AS nearest_junction, round_even(metres, 0)::INT AS distance_m
FROM unnamed_points LEFT JOIN closest USING (point)
