-- Distinct 18-character route IDs split into their seven fields.
SELECT DISTINCT
  LRSID,
  substring(LRSID, 1, 3) AS ParishFips,
  substring(LRSID, 4, 1) AS Prefix,
  substring(LRSID, 5, 6) AS RoadName,
  substring(LRSID, 11, 3) AS StreetType,
  substring(LRSID, 14, 1) AS Suffix,
  substring(LRSID, 15, 1) AS FeatureType,
  substring(LRSID, 16, 3) AS Sequence,
  substring(LRSID, 1, 14) || '_' || substring(LRSID, 16) AS RouteKey
FROM road_sections
WHERE length(LRSID) = 18
