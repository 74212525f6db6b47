-- The 25 single posts that buy the most relief, grouped by hotspot.
WITH posts AS (
    SELECT *, expected_relief_pct / officers_required AS per_officer
    FROM (SELECT * EXCLUDE (rank), unnest(range(officers_required)) AS post FROM relief_scores)
    ORDER BY per_officer DESC, cluster_id
    LIMIT 25
)
SELECT (row_number() OVER (ORDER BY per_officer DESC, cluster_id))::INT AS rank,
    cluster_id, junction_name, officers_required, count(*)::INT AS officers_assigned,
    round_even(per_officer * count(*) * 10, 0) / 10 AS relief_pct
FROM posts
GROUP BY cluster_id, junction_name, officers_required, per_officer
