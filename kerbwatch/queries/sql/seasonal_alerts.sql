-- Seasonal forecasts above their threshold, or the ten largest if there is none.
SELECT junction_name, date, hour, day_name, predicted_violations, alert_threshold,
    least(ceil(predicted_violations / 20), 6)::INT AS recommended_officers,
    CASE
        WHEN predicted_violations BETWEEN 1 AND 50 THEN 'Watch'
        WHEN predicted_violations BETWEEN 51 AND 100 THEN 'Warning'
        WHEN predicted_violations BETWEEN 101 AND 10000 THEN 'Critical'
    END AS severity,
    NOT bool_or(predicted_violations > alert_threshold) OVER () AS is_fallback
FROM seasonal_forecast JOIN junction_scorecard USING (junction_name)
QUALIFY if(
    is_fallback,
    row_number() OVER (ORDER BY predicted_violations DESC, junction_name, date, hour) <= 10,
    predicted_violations > alert_threshold)
