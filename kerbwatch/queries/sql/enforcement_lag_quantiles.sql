-- Exact quantiles of each station's closing times.
SELECT police_station, count(*) AS total_violations,
    count(enforcement_lag_hours) AS timed_rows,
    count(*) FILTER (enforcement_lag_hours < 0) AS negative_lags,
    quantile_cont(enforcement_lag_hours, 0.5) AS median_hours,
    quantile_cont(enforcement_lag_hours, 0.75) AS p75_hours,
    quantile_cont(enforcement_lag_hours, 0.9) AS p90_hours,
    max(enforcement_lag_hours) AS max_hours
FROM clean_violations
WHERE police_station IS NOT NULL
GROUP BY police_station
