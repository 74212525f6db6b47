-- Hotspots joined by chains of links of at most 500 metres.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.cluster_id, b.cluster_id AS neighbour
    FROM hotspot_profiles a
    JOIN hotspot_profiles b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE 12742e3 * asin(sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(a.longitude - b.longitude) / 2) ** 2)) <= 500
), reachable (cluster_id, reached) AS (
    SELECT cluster_id, neighbour FROM links
    UNION
    SELECT r.cluster_id, l.neighbour FROM reachable r JOIN links l ON l.cluster_id = r.reached
), zones AS (
    SELECT cluster_id, min(reached) AS zone_id FROM reachable GROUP BY cluster_id
)
SELECT cluster_id, top_junction, violation_count, zone_id,
    count(*) OVER (PARTITION BY zone_id) AS zone_hotspots,
    (sum(violation_count) OVER (PARTITION BY zone_id))::BIGINT AS zone_violations
FROM hotspot_profiles JOIN zones USING (cluster_id)
