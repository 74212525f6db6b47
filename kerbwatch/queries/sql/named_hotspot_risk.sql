-- Named hotspots scored against the busiest of them.
SELECT top_junction, violation_count, centroid_lat, centroid_lon, peak_hour,
    round_even(violation_count / max(violation_count) OVER () * 100 * 10, 0) / 10 AS risk_score
FROM named_hotspots
