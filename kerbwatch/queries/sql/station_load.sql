-- Each station's daily load per active officer.
SELECT police_station, date, count(*) AS violations,
    count(*) FILTER (unactioned_violation) AS unactioned,
    count(DISTINCT created_by_id) AS officers,
    count(*) / nullif(officers, 0) AS violations_per_officer,
    avg(enforcement_lag_hours) AS avg_lag_hours
FROM clean_violations
WHERE police_station IS NOT NULL AND date IS NOT NULL
GROUP BY police_station, date
