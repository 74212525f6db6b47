-- The newest version of each updated ticket, with its number of distinct versions.
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY id) AS versions
FROM violation_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1
