-- Tickets per junction, date and hour.
SELECT junction_name, date, hour, day_num, month, count(*) AS violations
FROM clean_violations
WHERE junction_name IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
