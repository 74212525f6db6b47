-- How many of the first ten priorities stay when each weight moves by a fifth.
WITH moves AS (
    SELECT *, unnest(['-20%', '20%']) AS perturbation, weight * unnest([0.8e0, 1.2e0]) AS moved
    FROM (VALUES ('VD', 0.50e0), ('CI', 0.35e0), ('FV', 0.15e0)) factors (feature, weight)
), scenarios AS (
    SELECT *, [
        if(base = weight, moved, base + (weight - moved) * (base / (1 - weight)))
        FOR base IN [0.50e0, 0.35e0, 0.15e0]
    ] AS w
    FROM moves
), outcomes AS (
    SELECT *, (
        SELECT count(*) FILTER (rank <= 10)
        FROM (
            SELECT rank FROM seasonal_priority_index
            ORDER BY w[1] * violation_density_norm + w[2] * congestion_impact_norm
                + w[3] * forecasted_violations_norm DESC, cluster_id
            LIMIT 10
        )
    )::INT AS stayed
    FROM scenarios
)
SELECT feature AS perturbed_feature, perturbation, round(moved, 3) AS new_weight,
    stayed AS top10_overlap, (stayed * 10) || '%' AS stability_score
FROM outcomes
