-- Each junction weighed by its vehicles, in hundredths so that the mean is exact.
WITH junctions AS (
    SELECT junction_name, count(*) AS violations,
        sum(CASE vehicle_type
            WHEN 'MAXI-CAB' THEN 1.8 WHEN 'CAR' THEN 1.4 WHEN 'PASSENGER AUTO' THEN 1.3
            WHEN 'MOTOR CYCLE' THEN 1.0 WHEN 'SCOOTER' THEN 1.0 ELSE 1.2
        END * 100)::BIGINT AS hundredths,
        lower(regexp_replace(junction_name, '^\s+|\s+$', '', 'g'))
            IN ('no junction', 'unknown', '') AS mid_block
    FROM violations
    WHERE validation_status = 'approved' AND junction_name IS NOT NULL
    GROUP BY junction_name
)
SELECT junction_name, violations,
    round_even(hundredths / violations, 0) / 100 AS vehicle_severity_avg,
    if(mid_block, 1.0, 1.8)::DOUBLE AS junction_multiplier,
    if(mid_block, 'Lane-Capacity-Reduction', 'Turning-Movement-Block') AS segmentation_type
FROM junctions
