-- The features of next week's hours at the twenty busiest junctions.
WITH latest AS (
    SELECT * FROM forecast_features
    QUALIFY row_number() OVER (PARTITION BY junction_name ORDER BY date DESC, hour DESC) = 1
), hours AS (
    SELECT DISTINCT junction_name, hour, jh_avg, jh_std FROM forecast_features
), days AS (
    SELECT DISTINCT junction_name, day_num, jd_avg FROM forecast_features
)
SELECT s.junction_name, s.date, dayname(s.date) AS day_name, s.hour, c.day_num,
    month(s.date)::INT AS month, c.is_weekend, l.junction_id, c.is_peak_hour, c.time_bin,
    c.hour_sin, c.hour_cos, c.day_sin, c.day_cos,
    l.junction_avg, l.junction_std, l.junction_median, l.junction_max,
    coalesce(h.jh_avg, l.junction_avg) AS jh_avg, coalesce(h.jh_std, 0) AS jh_std,
    coalesce(d.jd_avg, l.junction_avg) AS jd_avg,
    l.rolling_3d_avg, l.rolling_7d_avg, l.lag_1d, c.peak_weekend,
    s.hour * l.junction_id::BIGINT AS hour_junction_interaction
FROM future_slots s
JOIN latest l ON l.junction_name = s.junction_name
JOIN weekly_calendar c ON c.hour = s.hour AND c.day_num = isodow(s.date) - 1
LEFT JOIN hours h ON h.junction_name = s.junction_name AND h.hour = s.hour
LEFT JOIN days d ON d.junction_name = s.junction_name AND d.day_num = c.day_num
