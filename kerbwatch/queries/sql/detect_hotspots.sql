-- Named junctions and clusters, scored against the busiest of them.
SELECT * EXCLUDE (place, latitude, longitude),
    round_even(violation_count / max(violation_count) OVER () * 100 * 10, 0) / 10 AS risk_score
FROM hotspot_profiles
