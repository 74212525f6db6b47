-- Per junction and date, its mean total over the 1, 3 and 7 earlier dates with tickets.
SELECT junction_name, date,
    avg(sum(violations)) OVER (by_date ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS last_1,
    avg(sum(violations)) OVER (by_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS last_3,
    avg(sum(violations)) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS last_7
FROM hourly_panel
GROUP BY junction_name, date
WINDOW by_date AS (PARTITION BY junction_name ORDER BY date)
