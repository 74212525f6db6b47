-- Clean tickets whose coordinates are on the globe.
SELECT * FROM clean_violations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
