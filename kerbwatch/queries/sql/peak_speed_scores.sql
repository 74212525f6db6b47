-- Peak-hour speed before and after enforcement at the ten most congesting hotspots.
WITH speeds AS (
    SELECT c.cluster_id, c.junction_name, h.peak_hour, coalesce(j.violations, 0) AS parked,
        sqrt(greatest(parked, 1)) * junction_multiplier * 0.8 AS loss,
        greatest(35 - loss, 5) AS slow, greatest(35 - loss * 0.25, slow) AS fast
    FROM (SELECT * FROM congestion_impact ORDER BY cii DESC, cluster_id LIMIT 10) c
    JOIN detect_hotspots h ON h.cluster_id = c.cluster_id
    LEFT JOIN junction_hours j ON j.junction_name = c.junction_name AND j.hour = h.peak_hour
)
SELECT cluster_id, junction_name, peak_hour, parked AS violations_at_peak,
    round_even(slow * 10, 0) / 10 AS current_speed_kmh,
    round_even(fast * 10, 0) / 10 AS predicted_speed_kmh,
    round_even((fast - slow) / slow * 100 * 10, 0) / 10 AS improvement_pct,
    true AS is_estimated_metric
FROM speeds
