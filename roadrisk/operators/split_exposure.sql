-- Local sections sorted into scorable, missing-traffic and rejected.
SELECT HWYSectionsSK, AADT, SegmentLength,
  CASE WHEN AADT IS NULL THEN 'missing'
       WHEN AADT > 0 AND SegmentLength > 0 THEN 'scorable'
       ELSE 'rejected' END AS Exposure
FROM road_sections
WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104')
