-- Missing traffic of local sections filled from a touching neighbour of the
-- same route and class (one hop, original values).
WITH local AS (
  SELECT r.*
  FROM road_sections r
  JOIN parish_ref p ON r.ParishCode = p.ParishCode
  WHERE r.YEAR = 2022 AND length(r.LRSID) = 18 AND substring(r.LRSID, 15, 1) = '1'
    AND r.ControlSection IS NULL AND r.RoadClassificationCode IN ('103', '104')
)
SELECT HWYSectionsSK, LRSID, HighwayClassCode, BeginLogMile, EndLogMile, AADT,
  coalesce(AADT,
      CASE WHEN lag(EndLogMile) OVER w = BeginLogMile THEN lag(AADT) OVER w END,
      CASE WHEN lead(BeginLogMile) OVER w = EndLogMile THEN lead(AADT) OVER w END,
      NULL) AS ImputedAADT
FROM local
WINDOW w AS (PARTITION BY LRSID, HighwayClassCode ORDER BY BeginLogMile NULLS FIRST, EndLogMile NULLS FIRST, HWYSectionsSK)
