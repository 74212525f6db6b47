-- The ten vehicle types with the most approved tickets.
SELECT vehicle_type, count(*) AS violations,
    (row_number() OVER (ORDER BY count(*) DESC, vehicle_type))::INT AS rank
FROM violations
WHERE validation_status = 'approved' AND vehicle_type IS NOT NULL
GROUP BY vehicle_type
QUALIFY rank <= 10
