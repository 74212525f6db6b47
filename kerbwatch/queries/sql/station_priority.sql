-- Every police station measured, scored, ranked and staffed.
WITH hours AS (
    SELECT police_station, hour FROM clean_violations WHERE hour IS NOT NULL
    GROUP BY police_station, hour
    QUALIFY row_number() OVER (PARTITION BY police_station ORDER BY count(*) DESC, hour) = 1
), days AS (
    SELECT police_station, day_of_week FROM clean_violations WHERE day_of_week IS NOT NULL
    GROUP BY police_station, day_of_week
    QUALIFY row_number() OVER (PARTITION BY police_station ORDER BY count(*) DESC, day_of_week) = 1
), figures AS (
    SELECT police_station,
        count(*) AS total_violations,
        count(*) FILTER (unactioned_violation) AS unactioned_count,
        round_even(favg(enforcement_lag_hours) * 10, 0) / 10 AS avg_lag_hours,
        count(DISTINCT created_by_id) AS unique_officers,
        count(DISTINCT junction_name) AS unique_junctions,
        coalesce(any_value(hours.hour), 0) AS peak_hour,
        coalesce(any_value(days.day_of_week), 'Unknown') AS peak_day,
        round_even(unactioned_count / total_violations * 100 * 10, 0) / 10 AS unactioned_pct,
        round_even(total_violations / nullif(unique_officers, 0) * 10, 0) / 10
            AS violations_per_officer,
        round_even(count(*) FILTER (day_num >= 5) / count(*) * 1000, 0) / 1000 AS weekend_ratio,
        round_even(count(*) FILTER (v.hour NOT BETWEEN 6 AND 21) / count(*) * 1000, 0) / 1000
            AS night_ratio
    FROM clean_violations v
    LEFT JOIN hours USING (police_station)
    LEFT JOIN days USING (police_station)
    WHERE police_station IS NOT NULL
    GROUP BY police_station
), scored AS (
    SELECT *, round_even((
        total_violations / max(total_violations) OVER () * 40
        + coalesce(violations_per_officer / max(violations_per_officer) OVER () * 30, 0)
        + coalesce(unique_junctions / nullif(max(unique_junctions) OVER (), 0) * 20, 0)
        + weekend_ratio * 10) * 10, 0) / 10 AS priority_score
    FROM figures
)
SELECT *,
    (row_number() OVER (ORDER BY priority_score DESC, police_station))::INT AS priority_rank,
    if(unique_officers > 0, least(ceil(violations_per_officer / 50), 10), NULL)::INT
        AS recommended_officers
FROM scored
