-- Both indices with neutral road and forecast factors.
WITH scored AS (
    SELECT cluster_id, junction_name,
        round_even(least(
            density_score * 0.25 + junction_multiplier * 20 * 0.15 + peak_hour_concentration * 0.15
            + vehicle_severity_avg * 20 * 0.10 + 50 * 0.20,
            100) * 10, 0) / 10 AS impact,
        round_even((0.50 * density_score + 0.35 * impact + 0.15 * 50) * 10, 0) / 10 AS epi
    FROM congestion_impact
)
SELECT cluster_id, junction_name, NULL::VARCHAR AS road_class, NULL::VARCHAR AS nearby_poi_type,
    50e0 AS road_capacity_score, 0e0 AS choke_score, impact AS cii,
    CASE WHEN impact <= 20 THEN 'Low' WHEN impact <= 40 THEN 'Medium' WHEN impact <= 70 THEN 'High'
        ELSE 'Critical' END AS cii_band,
    50e0 AS forecasted_violations_norm, epi,
    (row_number() OVER (ORDER BY epi DESC, cluster_id))::INT AS rank
FROM scored
