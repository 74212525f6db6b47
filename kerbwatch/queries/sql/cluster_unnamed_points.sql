-- DBSCAN from all pairs, spreading the smallest core through each cluster.
WITH RECURSIVE cores AS MATERIALIZED (
    SELECT point FROM neighbour_pairs GROUP BY point HAVING sum(neighbour_rows) >= 10
), spread (point, root) USING KEY (point) AS (
    SELECT point, point FROM cores
    UNION ALL
    SELECT pair.neighbour, min(changed.root)
    FROM spread changed
    JOIN neighbour_pairs pair ON pair.point = changed.point
    JOIN recurring.spread known ON known.point = pair.neighbour AND known.root > changed.root
    GROUP BY pair.neighbour
), numbered AS (
    SELECT point AS neighbour, dense_rank() OVER (ORDER BY root) - 1 AS cluster_no FROM spread
), reached AS (
    SELECT point, min(cluster_no) AS cluster_no,
        if(bool_or(point = neighbour), 'core', 'border') AS role
    FROM neighbour_pairs JOIN numbered USING (neighbour)
    GROUP BY point
)
SELECT latitude, longitude, row_count,
    coalesce(role, 'noise') AS role, coalesce(cluster_no, -1) AS cluster_no
FROM unnamed_points LEFT JOIN reached USING (point)
