-- Every ordered pair of unnamed locations at most 500 metres apart.
SELECT a.point, b.point AS neighbour, b.row_count AS neighbour_rows
FROM unnamed_points a
JOIN unnamed_points b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE 12742e3 * asin(sqrt(
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * sin(radians(a.longitude - b.longitude) / 2) ** 2)) <= 500
