-- Each officer's series of tickets with no pause over 30 minutes, totalled per hotspot.
WITH steps AS (
    SELECT place, created_by_id, epoch_us(created_datetime) AS time,
        coalesce(time - lag(time) OVER (PARTITION BY place, created_by_id ORDER BY time) > 18e8,
            false)::INT AS opens
    FROM hotspot_tickets
    WHERE created_by_id IS NOT NULL AND created_datetime IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY place, created_by_id ORDER BY time) AS visit FROM steps
), stays AS (
    SELECT place, created_by_id, count(*) AS tickets, max(time) - min(time) AS length,
        min(time) - lag(min(time)) OVER (PARTITION BY place ORDER BY min(time)) AS gap
    FROM numbered
    GROUP BY place, created_by_id, visit
)
SELECT cluster_id, top_junction, violation_count,
    count(tickets) AS visits, count(DISTINCT created_by_id) AS officers,
    avg(tickets) AS violations_per_visit, coalesce(sum(length) / 36e8, 0) AS patrol_hours,
    median(gap / 36e8) AS median_revisit_hours
FROM hotspot_profiles LEFT JOIN stays USING (place)
GROUP BY ALL
