-- The hour-of-day pattern of the ten busiest junctions.
SELECT junction_name, hour, violations
FROM junction_hours JOIN junction_volumes USING (junction_name)
WHERE volume_rank <= 10
