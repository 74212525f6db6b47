-- The profile of every named junction with ten located tickets or more.
SELECT * EXCLUDE (cluster_id, place, latitude, longitude)
FROM hotspot_profiles
WHERE place.cluster_no < 0
