-- The 15 riskiest hotspots with the colour and size of their marker.
SELECT cluster_id, (row_number() OVER (ORDER BY risk_score DESC, cluster_id))::INT AS rank,
    top_junction, centroid_lat, centroid_lon, risk_score, violation_count, top_violation, peak_hour,
    CASE WHEN risk_score > 70 THEN 'red' WHEN risk_score >= 40 THEN 'orange' ELSE 'yellow' END
        AS tier,
    8 + violation_count / max(violation_count) OVER () * 17 AS radius
FROM detect_hotspots
QUALIFY rank <= 15
