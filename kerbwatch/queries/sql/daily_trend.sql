-- Approved tickets per day.
SELECT date, count(*) AS violations FROM clean_violations WHERE date IS NOT NULL GROUP BY date
