-- Clusters scored from their own tickets.
WITH own AS (
    SELECT place,
        round_even(
            count(*) FILTER (hour IN (8, 9, 10, 17, 18, 19, 20)) / count(*) * 100 * 10, 0) / 10
            AS peak,
        round_even(sum((violation_severity_score * 100)::BIGINT) / count(*), 0) / 100 AS severity,
        count(DISTINCT date) / (SELECT greatest(count(DISTINCT date), 1) FROM clean_violations)
            AS chronicity,
        coalesce(stddev_samp(hour), 0) AS hour_std
    FROM hotspot_tickets
    WHERE place.cluster_no >= 0
    GROUP BY place
)
SELECT cluster_id, junction_name, c.violation_count,
    peak AS peak_hour_concentration, severity AS vehicle_severity_avg, chronicity, hour_std, cii,
    round_even(least(
        density_score * 0.25 + 20 * 0.15 + peak * 0.15
        + severity * 20 * 0.10 + road_capacity_score * 0.20 + choke_score * 0.15,
        100) * 10, 0) / 10 AS member_cii
FROM own JOIN hotspot_profiles USING (place) JOIN congestion_impact c USING (cluster_id)
