-- Each junction's complete hourly series with its calendar lags.
WITH days AS (
    SELECT junction_name, unnest(generate_series(
        (SELECT min(date) FROM hourly_panel), (SELECT max(date) FROM hourly_panel), INTERVAL 1 DAY
    ))::DATE AS date
    FROM (SELECT DISTINCT junction_name FROM hourly_panel)
), series AS (
    SELECT junction_name, date, hour, coalesce(violations, 0) AS violations
    FROM (SELECT *, unnest(range(24))::INT AS hour FROM days)
    LEFT JOIN hourly_panel USING (junction_name, date, hour)
)
SELECT *,
    lag(violations, 1) OVER same_hour AS same_hour_yesterday,
    lag(violations, 7) OVER same_hour AS same_hour_last_week
FROM series
WINDOW same_hour AS (PARTITION BY junction_name, hour ORDER BY date)
