-- Next week's officers per station and hour, over its named hotspots.
SELECT top_police_station AS police_station, date, hour, count(*) AS staffed_junctions,
    sum(f.predicted_violations)::BIGINT AS predicted_violations,
    sum(least(ceil(f.predicted_violations / 20), 6))::BIGINT AS officers_needed,
    first(junction_name ORDER BY f.predicted_violations DESC, junction_name) AS lead_junction
FROM seasonal_forecast f JOIN named_hotspots ON top_junction = junction_name
WHERE f.predicted_violations > 0
GROUP BY ALL
