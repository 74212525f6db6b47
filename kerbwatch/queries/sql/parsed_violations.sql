-- Every raw ticket with its creation and closure in UTC and its labels.
SELECT v.*, opening.utc AS created, closing.utc AS closed, coalesce(l.labels, []) AS labels
FROM violations v
LEFT JOIN parsed_times opening ON opening.text = v.created_datetime
LEFT JOIN parsed_times closing ON closing.text = v.closed_date
LEFT JOIN parsed_labels l ON l.violation_type = v.violation_type
