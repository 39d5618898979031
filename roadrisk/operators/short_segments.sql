-- Local sections no longer than 150 ft, banded at 50 ft.
SELECT HWYSectionsSK, LRSID, BeginLogMile, EndLogMile, SegmentLength,
  CASE WHEN SegmentLength <= 0.0094697 THEN '50ft' ELSE '150ft' END AS LengthBand
FROM road_sections
WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104') AND SegmentLength <= 0.0284091
