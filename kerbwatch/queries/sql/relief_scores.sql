-- Hotspots ranked by the relative relief that enforcement promises.
WITH weighed AS (
    SELECT *, ln(1 + violation_count) / max(ln(1 + violation_count)) OVER () * 100
        * (cii / 100) * junction_multiplier AS gain
    FROM congestion_impact
), scored AS (
    SELECT *, round_even(gain / max(gain) OVER () * 45 * 10, 0) / 10 AS expected_relief_pct
    FROM weighed
)
SELECT cluster_id, (row_number() OVER (ORDER BY expected_relief_pct DESC, cluster_id))::INT AS rank,
    junction_name, violation_count, cii, expected_relief_pct,
    least(ceil(violation_count / 2000), 10)::INT AS officers_required, true AS is_estimated_metric
FROM scored
