-- The fifty riskiest hotspots in the dashboard's field names.
SELECT (row_number() OVER (ORDER BY risk_score DESC, cluster_id))::INT AS id, cluster_id,
    centroid_lat AS lat, centroid_lon AS lon, top_junction AS junction, risk_score, violation_count,
    top_violation, top_vehicle_type AS top_vehicle, peak_hour, peak_day,
    road_class, road_capacity_loss_factor, nearby_poi_type, choke_proximity_score
FROM enrich_hotspots
QUALIFY id <= 50
