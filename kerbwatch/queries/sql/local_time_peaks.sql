-- Each junction's peak times in UTC and at +05:30.
WITH clocks AS (
    SELECT junction_name, hour AS utc_hour,
        timezone('UTC', created_datetime) + INTERVAL 330 MINUTE AS shifted,
        hour(shifted)::INT AS local_hour, dayname(shifted) AS local_day
    FROM clean_violations
    WHERE junction_name IS NOT NULL AND date IS NOT NULL
), tallied AS (
    SELECT *,
        count(*) OVER (PARTITION BY junction_name, utc_hour) AS in_utc_hour,
        count(*) OVER (PARTITION BY junction_name, local_hour) AS in_local_hour,
        count(*) OVER (PARTITION BY junction_name, local_day) AS on_local_day
    FROM clocks
)
SELECT junction_name, count(*) AS violations,
    first(utc_hour ORDER BY in_utc_hour DESC, utc_hour) AS utc_peak_hour,
    first(local_hour ORDER BY in_local_hour DESC, local_hour) AS local_peak_hour,
    first(local_day ORDER BY on_local_day DESC, local_day) AS local_peak_day,
    count(*) FILTER (utc_hour IN (8, 9, 10, 17, 18, 19, 20)) / count(*) * 100 AS utc_peak_pct,
    count(*) FILTER (local_hour IN (8, 9, 10, 17, 18, 19, 20)) / count(*) * 100 AS local_peak_pct
FROM tallied
GROUP BY junction_name
