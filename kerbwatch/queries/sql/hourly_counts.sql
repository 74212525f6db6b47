-- Tickets, unactioned tickets and severity per junction and clock hour.
SELECT junction_name, timezone('UTC', date + to_hours(hour)) AS hour_start, count(*) AS violations,
    count(*) FILTER (unactioned_violation) AS unactioned,
    sum(violation_severity_score) AS severity_sum
FROM clean_violations
WHERE junction_name IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
