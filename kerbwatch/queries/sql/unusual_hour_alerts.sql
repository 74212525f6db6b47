-- Coming hours that often passed the ninth decile of their junction's hours, empty ones included.
WITH hours AS (
    SELECT *,
        quantile_cont(violations, 0.9) OVER (PARTITION BY junction_name) AS alert_threshold
    FROM zero_filled_panel
), weekly AS (
    SELECT junction_name, max(date) + 7 AS next_date, hour, dayname(date) AS day_name,
        sum(violations) / count(*) AS expected_violations, alert_threshold,
        count_if(violations > alert_threshold) AS passes, passes / count(*) AS pass_share
    FROM hours
    GROUP BY junction_name, hour, day_name, alert_threshold
)
SELECT junction_name, next_date AS date, hour, day_name, expected_violations, alert_threshold,
    pass_share, least(ceil(expected_violations / 20), 6)::INT AS recommended_officers,
    CASE
        WHEN expected_violations <= 50 THEN 'Watch'
        WHEN expected_violations <= 100 THEN 'Warning'
        WHEN expected_violations <= 10000 THEN 'Critical'
    END AS severity
FROM weekly
WHERE expected_violations > alert_threshold AND passes > 1 AND pass_share >= 0.3
