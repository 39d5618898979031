-- Stand-in segments with class description (left join) and owning parish and
-- district by route prefix (inner join on the FIPS code).
SELECT s.HWYSectionsSK, s.LRSID, substring(s.LRSID, 1, 3) AS LRSIDParishCode, s.HighwayClassCode,
  h.HighwayClass AS HighwayClassDescription,
  p.ParishDescription AS ParishOwnership,
  p.District_DOTD AS DOTDDistrictOwnership
FROM (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1') s
LEFT JOIN highway_class_ref h ON h.HighwayClassCode = s.HighwayClassCode
JOIN parish_ref p ON p.FIPS_Code = substring(s.LRSID, 1, 3)
