-- Each crash report with the route of the section it points at (any year).
SELECT c.*, r.LRSID,
  CASE WHEN length(r.LRSID) >= 15 THEN substring(r.LRSID, 1, 14) || '_' || substring(r.LRSID, 16) END AS RouteKey,
  substring(r.LRSID, 15, 1) AS FeatureType
FROM crash_reports c
JOIN road_sections r ON c.HWYSectionsAK = r.HWYSectionsSK
