-- The raw table after each winning update has replaced the rows of its id.
SELECT v.*, NULL::BIGINT AS update_id, 'kept' AS merge_action
FROM violations v ANTI JOIN winning_updates w ON v.id = w.id
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at, versions),
    if(EXISTS (SELECT 1 FROM violations v WHERE v.id = w.id), 'updated', 'inserted') AS merge_action
FROM winning_updates w
