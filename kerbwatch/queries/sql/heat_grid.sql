-- Located tickets per map cell of a thousandth of a degree.
SELECT floor(latitude * 1000)::BIGINT AS lat_cell, floor(longitude * 1000)::BIGINT AS lon_cell,
    (lat_cell + 0.5e0) / 1000 AS center_lat, (lon_cell + 0.5e0) / 1000 AS center_lon,
    count(*) AS violations
FROM located_violations
GROUP BY lat_cell, lon_cell
