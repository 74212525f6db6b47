-- Next week's counts as the hour's mean, scaled by the weekday's level.
WITH junctions AS (
    SELECT junction_name, avg(violations) AS j FROM hourly_panel GROUP BY ALL
), hours AS (
    SELECT junction_name, hour, avg(violations) AS h FROM hourly_panel GROUP BY ALL
), days AS (
    SELECT junction_name, dayname(date) AS day_name, avg(violations) AS d
    FROM hourly_panel
    GROUP BY ALL
)
SELECT junction_name, date, hour, day_name,
    round_even(coalesce(h, j) * (coalesce(d, j) / j), 0)::BIGINT AS predicted_violations
FROM (SELECT *, dayname(date) AS day_name FROM future_slots)
JOIN junctions USING (junction_name)
LEFT JOIN hours USING (junction_name, hour)
LEFT JOIN days USING (junction_name, day_name)
