-- Stand-in segments of a known class with direction, plus the owning parish
-- name by route prefix when there is one.
SELECT s.HWYSectionsSK, s.LRSID, s.HighwayClassCode,
  CASE WHEN upper(h.HighwayClass) LIKE '%DIVIDED%' THEN [1, 2] ELSE [1] END AS Direction,
  p.ParishDescription AS OwnershipParish
FROM (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1') s
JOIN highway_class_ref h ON h.HighwayClassCode = s.HighwayClassCode
LEFT JOIN parish_ref p ON p.FIPS_Code = substring(s.LRSID, 1, 3)
