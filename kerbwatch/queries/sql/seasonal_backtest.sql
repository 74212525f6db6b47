-- Errors of the average-based forecasts on each of the last four weeks.
WITH folded AS (
    SELECT *, unnest([1, 2, 3, 4]) AS fold, (SELECT max(date) FROM hourly_panel) AS latest
    FROM hourly_panel
), spans AS (
    SELECT *, latest - fold * 7 + 1 AS first_date, if(date < first_date, violations, NULL) AS known
    FROM folded
), tested AS (
    SELECT fold, first_date, violations,
        avg(known) OVER (PARTITION BY fold, junction_name) AS junction_mean,
        coalesce(avg(known) OVER (PARTITION BY fold, junction_name, hour), junction_mean)
            AS hour_mean,
        hour_mean * coalesce(
            avg(known) OVER (PARTITION BY fold, junction_name, day_num) / junction_mean, 1)
            AS seasonal
    FROM spans
    QUALIFY date BETWEEN first_date AND first_date + 6 AND junction_mean IS NOT NULL
)
SELECT fold, method, first_date, count(*) AS test_rows,
    avg(abs(violations - predicted)) AS mae,
    sqrt(avg((violations - predicted) ** 2)) AS rmse,
    1 - avg((violations - predicted) ** 2) / nullif(var_pop(violations), 0) AS r2,
    avg(abs(violations - predicted) / violations) * 100 AS mape
FROM (UNPIVOT tested ON junction_mean, hour_mean, seasonal INTO NAME method VALUE predicted)
GROUP BY ALL
