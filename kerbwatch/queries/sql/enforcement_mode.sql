-- Each hotspot as a site for a camera, a patrol or monitoring.
WITH classed AS (
    SELECT cluster_id, junction_name, cii,
        coalesce(s.chronicity, 0) AS days_share, coalesce(s.hour_std, 0) AS spread,
        days_share > 0.6 AND spread < 4 AS regular,
        cii >= quantile_cont(cii, 0.75) OVER () AS severe,
        round_even(days_share * 100, 0)::INT AS days_pct
    FROM congestion_impact LEFT JOIN junction_scorecard s USING (junction_name)
)
SELECT cluster_id, junction_name, cii, days_share AS chronicity, spread AS hour_std,
    CASE
        WHEN regular THEN 'Fixed ANPR Camera / Signage Candidate'
        WHEN severe THEN 'Mobile Patrol Candidate'
        ELSE 'Monitor Only'
    END AS enforcement_mode,
    CASE
        WHEN regular THEN format(
            'Chronic daily pattern ({}% days), highly clustered times (std {:.1f}h)'
                || ' — fixed camera more cost-effective than patrol',
            days_pct, round_even(spread * 10, 0) / 10)
        WHEN severe THEN format(
            'High congestion impact (CII {:.1f}) but variable timing/frequency'
                || ' — prioritize for mobile patrol routing',
            cii)
        ELSE format(
            'Low/moderate congestion impact (CII {:.1f}), low chronicity ({}% days)'
                || ' — monitor via analytics',
            cii, days_pct)
    END AS reason_string
FROM classed
