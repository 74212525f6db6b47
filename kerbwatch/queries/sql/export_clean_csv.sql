-- The clean table as it returns from CSV, where empty text has become null.
SELECT * REPLACE (
    nullif(id, '') AS id,
    nullif(location, '') AS location,
    nullif(vehicle_number, '') AS vehicle_number,
    nullif(vehicle_type, '') AS vehicle_type,
    nullif(violation_type, '') AS violation_type,
    nullif(junction_name, '') AS junction_name,
    nullif(police_station, '') AS police_station,
    nullif(created_by_id, '') AS created_by_id,
    nullif(closed_date, '') AS closed_date,
    nullif(primary_violation, '') AS primary_violation
)
FROM clean_violations
