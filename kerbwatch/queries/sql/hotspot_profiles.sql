-- Every place with ten tickets or more, with its exact centre and most frequent values.
WITH traits AS (
    SELECT place, police_station, vehicle_type, primary_violation, day_of_week,
        printf('%02d', hour) AS hour
    FROM hotspot_tickets
), commonest AS (
    SELECT place, trait, value
    FROM (UNPIVOT traits ON COLUMNS(* EXCLUDE place) INTO NAME trait VALUE value)
    GROUP BY place, trait, value
    QUALIFY row_number() OVER (PARTITION BY place, trait ORDER BY count(*) DESC, value) = 1
), typical AS (
    SELECT place, map_from_entries(list((trait, value))) AS usual FROM commonest GROUP BY place
), totals AS (
    SELECT place, count(*) AS violation_count, avg(center_count) AS policing,
        -- Summed exactly and rounded to a double once, or row order would decide rounding ties.
        sum((latitude * 2 ** 48)::BIGINT)::VARCHAR::DOUBLE / 2 ** 48 / count(*) AS latitude,
        sum((longitude * 2 ** 48)::BIGINT)::VARCHAR::DOUBLE / 2 ** 48 / count(*) AS longitude
    FROM hotspot_tickets
    GROUP BY place
    HAVING count(*) >= 10
)
SELECT row_number() OVER (ORDER BY place) - 1 AS cluster_id,
    if(place.cluster_no < 0, place.name,
        'Cluster near ' || coalesce(usual['police_station'], 'Unknown')) AS top_junction,
    round_even(latitude * 1e6, 0) / 1e6 AS centroid_lat,
    round_even(longitude * 1e6, 0) / 1e6 AS centroid_lon,
    violation_count,
    coalesce(round_even(policing * 100, 0) / 100, 0) AS center_count_mean,
    coalesce(usual['police_station'], 'Unknown') AS top_police_station,
    coalesce(usual['vehicle_type'], 'Unknown') AS top_vehicle_type,
    usual['primary_violation'] AS top_violation,
    coalesce(usual['hour']::INT, 0) AS peak_hour,
    coalesce(usual['day_of_week'], 'Unknown') AS peak_day,
    place, latitude, longitude
FROM totals JOIN typical USING (place)
