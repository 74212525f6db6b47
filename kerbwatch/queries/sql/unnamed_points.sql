-- Distinct locations of unnamed tickets, numbered by latitude, then longitude.
SELECT latitude, longitude, count(*) AS row_count,
    row_number() OVER (ORDER BY latitude, longitude) AS point
FROM located_violations
WHERE junction_name = 'No Junction'
GROUP BY latitude, longitude
