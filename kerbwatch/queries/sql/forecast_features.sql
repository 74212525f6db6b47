-- The features of the twenty busiest junctions, numbered among themselves.
SELECT f.* REPLACE (
    (dense_rank() OVER by_name - 1)::INT AS junction_id,
    hour * (dense_rank() OVER by_name - 1) AS hour_junction_interaction
)
FROM features_all_junctions f JOIN junction_volumes USING (junction_name)
WHERE volume_rank <= 20
WINDOW by_name AS (ORDER BY junction_name)
