-- Inventory rows whose route is on the watch list (semi join).
SELECT *
FROM road_sections
WHERE LRSID IN (SELECT LRSID FROM route_watchlist)
