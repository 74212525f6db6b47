-- Hourly counts split by time, with statistics of the training rows only.
WITH parted AS (
    SELECT *, if(max(date) OVER () - date < 7, 'test', 'train') AS split,
        if(split = 'train', violations, NULL) AS known
    FROM hourly_panel
)
SELECT junction_name, date, hour, violations, split,
    avg(known) OVER junction AS junction_avg,
    coalesce(stddev_samp(known) OVER junction, 0) AS junction_std,
    median(known) OVER junction AS junction_median,
    max(known) OVER junction AS junction_max,
    coalesce(avg(known) OVER (PARTITION BY junction_name, hour), junction_avg) AS jh_avg,
    coalesce(stddev_samp(known) OVER (PARTITION BY junction_name, hour), 0) AS jh_std,
    coalesce(avg(known) OVER (PARTITION BY junction_name, day_num), junction_avg) AS jd_avg,
    coalesce(last_1, junction_avg) AS lag_1d,
    coalesce(last_3, junction_avg) AS rolling_3d_avg,
    coalesce(last_7, junction_avg) AS rolling_7d_avg
FROM parted JOIN daily_lags USING (junction_name, date)
WINDOW junction AS (PARTITION BY junction_name)
QUALIFY junction_avg IS NOT NULL
