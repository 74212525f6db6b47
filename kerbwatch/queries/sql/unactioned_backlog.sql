-- Each station's openings, closings and open stock per day.
WITH taken AS (
    SELECT * FROM clean_violations WHERE police_station IS NOT NULL AND date IS NOT NULL
), moves AS (
    SELECT police_station, date, 1 AS step FROM taken
    UNION ALL
    SELECT police_station, greatest(date, timezone('UTC', action_taken_timestamp)::DATE), -1
    FROM taken
    WHERE NOT unactioned_violation
)
SELECT police_station, date,
    count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (PARTITION BY police_station ORDER BY date))::BIGINT AS backlog
FROM moves
GROUP BY police_station, date
