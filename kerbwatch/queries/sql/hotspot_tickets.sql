-- Located tickets of named junctions and of clusters, with the place that they count for.
SELECT *, {cluster_no: -1, name: junction_name} AS place
FROM located_violations
WHERE junction_name <> 'No Junction'
UNION ALL
SELECT v.*, {cluster_no: cluster_no, name: ''}
FROM located_violations v JOIN cluster_unnamed_points USING (latitude, longitude)
WHERE junction_name = 'No Junction' AND cluster_no >= 0
