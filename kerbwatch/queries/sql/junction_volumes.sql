-- Every junction name, ranked by its tickets.
SELECT junction_name, row_number() OVER (ORDER BY count(*) DESC, junction_name) AS volume_rank
FROM clean_violations
WHERE junction_name IS NOT NULL
GROUP BY junction_name
