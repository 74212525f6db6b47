-- Each station's tickets by every label that they carry.
WITH tickets AS (
    SELECT police_station, count(*) OVER (PARTITION BY police_station) AS station_rows,
        if(len(violation_list) = 0, ['UNKNOWN'],
            [upper(regexp_replace(item, '^\s+|\s+$', '', 'g')) FOR item IN violation_list])
            AS labels
    FROM clean_violations
    WHERE police_station IS NOT NULL
)
SELECT police_station, label, count(*) AS violations,
    count(*) FILTER (label = labels[1]) AS as_primary,
    count(*) FILTER (list_unique(labels) > 1) AS with_others,
    count(*) / any_value(station_rows) * 100 AS station_pct
FROM (SELECT *, unnest(list_distinct(labels)) AS label FROM tickets)
GROUP BY police_station, label
