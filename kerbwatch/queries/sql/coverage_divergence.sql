-- Each hotspot's relative load against its relative policing.
SELECT cluster_id, top_junction, violation_count, center_count_mean,
    violation_count / max(violation_count) OVER () AS density_norm,
    if(max(center_count_mean) OVER () > 0, center_count_mean / max(center_count_mean) OVER (), 0)
        AS center_norm,
    density_norm - center_norm AS divergence,
    CASE
        WHEN divergence > 0.2 THEN 'Under-policed Hotspot'
        WHEN divergence < -0.2 THEN 'Over-policed Easy Spot'
        ELSE 'Balanced'
    END AS status
FROM detect_hotspots
