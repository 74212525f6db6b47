-- The current status of every updated ticket.
SELECT id, update_id, exported_at, validation_status, junction_name,
    timezone('UTC', utc) AS action_taken_timestamp,
    validation_status IS NOT DISTINCT FROM 'approved' AND utc IS NULL AS unactioned_violation,
    versions
FROM winning_updates LEFT JOIN parsed_times ON text = closed_date
