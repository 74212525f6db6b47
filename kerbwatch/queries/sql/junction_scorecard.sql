-- Peak share, severity, regularity and alert threshold of every junction.
WITH thresholds AS (
    SELECT junction_name, median(violations) AS threshold FROM junction_hours GROUP BY ALL
)
SELECT junction_name, count(*) AS violations,
    count(*) FILTER (hour IN (8, 9, 10, 17, 18, 19, 20)) / count(*) * 100 AS peak_pct,
    avg(violation_severity_score) AS severity_avg,
    count(DISTINCT date) AS active_days,
    active_days / (SELECT greatest(count(DISTINCT date), 1) FROM clean_violations) AS chronicity,
    coalesce(stddev_samp(hour), 0) AS hour_std,
    coalesce(any_value(threshold), 0) AS alert_threshold
FROM clean_violations LEFT JOIN thresholds USING (junction_name)
WHERE junction_name IS NOT NULL
GROUP BY junction_name
