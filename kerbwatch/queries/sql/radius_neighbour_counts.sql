-- Locations and tickets within 500 metres of each unnamed location.
SELECT latitude, longitude, row_count,
    count(*) AS neighbour_points, sum(neighbour_rows)::BIGINT AS neighbour_rows
FROM unnamed_points JOIN neighbour_pairs USING (point)
GROUP BY ALL
