-- Located tickets per map cell in seven-day windows that start every day.
SELECT date - days_back AS window_start,
    floor(latitude * 100)::BIGINT AS lat_cell, floor(longitude * 100)::BIGINT AS lon_cell,
    count(*) AS violations
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM located_violations WHERE date IS NOT NULL)
GROUP BY ALL
