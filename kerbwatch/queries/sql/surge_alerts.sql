-- Hours whose count is above their junction's median hourly count.
SELECT junction_name, date, hour, violations,
    median(violations) OVER (PARTITION BY junction_name) AS alert_threshold,
    least(ceil(violations / 20), 6)::INT AS recommended_officers,
    CASE
        WHEN violations BETWEEN 1 AND 50 THEN 'Watch'
        WHEN violations BETWEEN 51 AND 100 THEN 'Warning'
        WHEN violations BETWEEN 101 AND 10000 THEN 'Critical'
    END AS severity
FROM hourly_panel
QUALIFY violations > alert_threshold
