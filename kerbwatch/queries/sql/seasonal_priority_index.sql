-- Hotspots ranked on density, congestion and the seasonal forecast.
WITH totals AS (
    SELECT junction_name, sum(predicted_violations)::BIGINT AS total
    FROM seasonal_forecast
    GROUP BY junction_name
), scored AS (
    SELECT cluster_id, junction_name, density_score, cii, coalesce(total, 0) AS forecast_total,
        coalesce(round_even(total / nullif(max(total) OVER (), 0) * 100 * 10, 0) / 10, 0) AS norm,
        round_even((0.50 * density_score + 0.35 * cii + 0.15 * norm) * 10, 0) / 10 AS epi
    FROM congestion_impact LEFT JOIN totals USING (junction_name)
)
SELECT cluster_id, (row_number() OVER (ORDER BY epi DESC, cluster_id))::INT AS rank,
    junction_name, epi, density_score AS violation_density_norm, cii AS congestion_impact_norm,
    forecast_total, norm AS forecasted_violations_norm,
    format('Deploy {} officers, {} {}:00-{}:00, focus on {} {}',
        least(ceil(violation_count / 2000), 6)::INT, peak_day, peak_hour, peak_hour + 2,
        top_vehicle_type, lower(top_violation)) AS recommended_action
FROM scored JOIN detect_hotspots USING (cluster_id)
