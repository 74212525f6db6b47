-- The 23 features of every hourly count.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY junction_name) - 1 AS number FROM hourly_panel
)
SELECT junction_name, date, violations, hour, day_num, month, is_weekend,
    number::INT AS junction_id, is_peak_hour, time_bin, hour_sin, hour_cos, day_sin, day_cos,
    avg(violations) OVER junction AS junction_avg,
    coalesce(stddev_samp(violations) OVER junction, 0) AS junction_std,
    median(violations) OVER junction AS junction_median,
    max(violations) OVER junction AS junction_max,
    avg(violations) OVER (PARTITION BY junction_name, hour) AS jh_avg,
    coalesce(stddev_samp(violations) OVER (PARTITION BY junction_name, hour), 0) AS jh_std,
    avg(violations) OVER (PARTITION BY junction_name, day_num) AS jd_avg,
    coalesce(last_3, junction_avg) AS rolling_3d_avg,
    coalesce(last_7, junction_avg) AS rolling_7d_avg,
    coalesce(last_1, junction_avg) AS lag_1d,
    peak_weekend, hour * number AS hour_junction_interaction
FROM numbered
JOIN daily_lags USING (junction_name, date)
JOIN weekly_calendar USING (hour, day_num)
WINDOW junction AS (PARTITION BY junction_name)
