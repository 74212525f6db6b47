-- How many raw rows break each quality rule.
WITH tickets AS (
    SELECT *, count(id) OVER (PARTITION BY id) AS copies FROM parsed_violations
), counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (id IS NULL) AS id_missing,
        count(*) FILTER (copies > 1) AS id_repeated,
        count(*) FILTER (validation_status IS DISTINCT FROM 'approved') AS not_approved,
        count(*) - count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS not_located,
        count(*) FILTER (created IS NULL) AS created_unreadable,
        count(closed_date) FILTER (closed IS NULL) AS closed_unreadable,
        count(*) FILTER (closed < created) AS closed_before_created,
        count(*) FILTER (len(labels) = 0) AS no_labels,
        count(*) FILTER (junction_name IS NULL) AS junction_missing,
        count(*) FILTER (police_station IS NULL) AS station_missing
    FROM tickets
)
SELECT rule, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule VALUE failed_rows)
