-- Distinct names (quotes removed, NULL as ''), parish codes and districts per
-- route, sorted, plus the names as JSON text.
SELECT LRSID,
  list_sort(list_distinct(list(replace(coalesce(RouteNameFull, ''), '"', '')))) AS RouteNames,
  list_sort(list_distinct(list(coalesce(ParishCode, '')))) AS ParishCodes,
  list_sort(list_distinct(list(coalesce(DOTDDistrict, '')))) AS DOTDDistricts,
  CAST(to_json(list_sort(list_distinct(list(replace(coalesce(RouteNameFull, ''), '"', ''))))) AS VARCHAR) AS RouteNamesJson
FROM road_sections
WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104')
GROUP BY LRSID
