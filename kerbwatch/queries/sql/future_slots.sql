-- Every hour of the seven days after the latest ticket, for every junction of the panel.
SELECT junction_name,
    (SELECT max(date) FROM clean_violations) + (slot // 24 + 1)::INT AS date,
    (slot % 24)::INT AS hour
FROM (
    SELECT junction_name, unnest(range(168)) AS slot
    FROM (SELECT DISTINCT junction_name FROM hourly_panel)
)
