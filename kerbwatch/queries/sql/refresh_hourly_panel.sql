-- The hourly counts that differ once the updates are merged.
WITH merged AS (
    SELECT junction_name, utc::DATE AS date, hour(utc)::INT AS hour, count(*) AS violations
    FROM merge_violation_updates JOIN parsed_times ON text = created_datetime
    WHERE validation_status = 'approved' AND junction_name IS NOT NULL AND utc IS NOT NULL
    GROUP BY ALL
)
SELECT junction_name, date, hour,
    coalesce(stored.violations, 0) AS old_violations,
    coalesce(merged.violations, 0) AS new_violations,
    CASE WHEN old_violations = 0 THEN 'added' WHEN new_violations = 0 THEN 'removed'
        ELSE 'changed' END AS change_type
FROM hourly_panel AS stored FULL JOIN merged USING (junction_name, date, hour)
WHERE old_violations <> new_violations
