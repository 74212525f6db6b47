-- The ten busiest hotspots with their congestion index.
SELECT cluster_id,
    (row_number() OVER (ORDER BY violation_count DESC, cluster_id))::INT AS volume_rank,
    junction_name, violation_count, cii, cii_band
FROM congestion_impact
QUALIFY volume_rank <= 10
