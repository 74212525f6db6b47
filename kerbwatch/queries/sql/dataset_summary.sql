-- The headline figures.
SELECT count(*) AS total_violations, min(date) AS first_date, max(date) AS last_date,
    (SELECT count(*) FROM detect_hotspots) AS total_hotspots,
    count(DISTINCT police_station) AS police_stations, count(DISTINCT junction_name) AS junctions
FROM clean_violations
