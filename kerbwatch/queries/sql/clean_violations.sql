-- Approved tickets with their times, calendar parts, lag, labels and severity.
SELECT id,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    location, vehicle_number, vehicle_type, violation_type,
    timezone('UTC', created) AS created_datetime,
    validation_status, junction_name, police_station, created_by_id, closed_date,
    if(isnan(center_count), NULL, center_count) AS center_count,
    timezone('UTC', closed) AS action_taken_timestamp,
    (epoch_us(closed) - epoch_us(created)) / 3.6e9 AS enforcement_lag_hours,
    closed IS NULL AS unactioned_violation,
    hour(created)::INT AS hour,
    dayname(created) AS day_of_week,
    (isodow(created) - 1)::INT AS day_num,
    coalesce(weekofyear(created), 0)::INT AS week,
    month(created)::INT AS month,
    created::DATE AS date,
    labels AS violation_list,
    coalesce(labels[1], 'UNKNOWN') AS primary_violation,
    len(labels)::INT AS violation_count_multi,
    coalesce(list_sum([
        CASE upper(regexp_replace(label, '^\s+|\s+$', '', 'g'))
            WHEN 'PARKING NEAR ROAD CROSSING' THEN 2.0
            WHEN 'PARKING AT CORNER' THEN 1.8
            WHEN 'FOOTPATH PARKING' THEN 1.5
            WHEN 'DOUBLE PARKING' THEN 1.5
            WHEN 'WRONG PARKING' THEN 1.2
            ELSE 1.0
        END
        FOR label IN labels
    ]), 1)::DOUBLE AS violation_severity_score
FROM parsed_violations
WHERE validation_status = 'approved'
