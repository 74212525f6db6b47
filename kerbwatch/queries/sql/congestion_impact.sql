-- Every hotspot's Congestion Impact Index.
WITH pressure AS (
    SELECT junction_name AS top_junction,
        round_even(
            count(*) FILTER (hour IN (8, 9, 10, 17, 18, 19, 20)) / count(*) * 100 * 10, 0) / 10
            AS peak,
        round_even(sum((violation_severity_score * 100)::BIGINT) / count(*), 0) / 100 AS severity
    FROM clean_violations
    GROUP BY junction_name
)
SELECT cluster_id, top_junction AS junction_name, violation_count, risk_score AS density_score,
    if(lower(regexp_replace(top_junction, '^\s+|\s+$', '', 'g')) IN ('no junction', 'unknown', ''),
        1.0, 1.8)::DOUBLE AS junction_multiplier,
    coalesce(peak, 0) AS peak_hour_concentration,
    coalesce(severity, 1.2) AS vehicle_severity_avg,
    road_capacity_loss_factor * 100 AS road_capacity_score,
    choke_proximity_score * 100 AS choke_score,
    road_class, nearby_poi_type,
    round_even(least(
        density_score * 0.25 + junction_multiplier * 20 * 0.15 + peak_hour_concentration * 0.15
        + vehicle_severity_avg * 20 * 0.10 + road_capacity_score * 0.20 + choke_score * 0.15,
        100) * 10, 0) / 10 AS cii,
    CASE WHEN cii <= 20 THEN 'Low' WHEN cii <= 40 THEN 'Medium' WHEN cii <= 70 THEN 'High'
        ELSE 'Critical' END AS cii_band,
    true AS is_estimated_metric
FROM enrich_hotspots LEFT JOIN pressure USING (top_junction)
