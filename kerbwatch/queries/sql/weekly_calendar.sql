-- The calendar features of each of the 168 hours of a week.
SELECT (slot % 24)::INT AS hour, (slot // 24)::INT AS day_num,
    (day_num >= 5)::INT AS is_weekend,
    (hour IN (8, 9, 10, 17, 18, 19, 20))::INT AS is_peak_hour,
    (hour > 6)::INT + (hour > 12)::INT + (hour > 18)::INT AS time_bin,
    round(sin(2 * pi() * hour / 24), 4) + 0 AS hour_sin,
    round(cos(2 * pi() * hour / 24), 4) + 0 AS hour_cos,
    round(sin(2 * pi() * day_num / 7), 4) + 0 AS day_sin,
    round(cos(2 * pi() * day_num / 7), 4) + 0 AS day_cos,
    is_peak_hour * is_weekend AS peak_weekend
FROM range(168) AS week (slot)
