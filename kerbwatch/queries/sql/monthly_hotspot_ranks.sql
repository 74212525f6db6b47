-- Named hotspots ranked within each month, beside their figures of the month before.
WITH ranked AS (
    SELECT date_trunc('month', date)::DATE AS month_start, junction_name,
        count(*) AS violation_count,
        round_even(count(*) / max(count(*)) OVER (PARTITION BY month_start) * 100 * 10, 0) / 10
            AS risk_score,
        (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, junction_name))::INT
            AS rank
    FROM located_violations
    WHERE junction_name <> 'No Junction' AND date IS NOT NULL
    GROUP BY month_start, junction_name
    HAVING count(*) >= 10
)
SELECT this.*, earlier.violation_count AS previous_count, earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier ON earlier.junction_name = this.junction_name
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
