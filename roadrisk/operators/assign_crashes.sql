-- Study crashes placed on stand-in segments by direction-neutral route and
-- closed milepost range; one row per (segment, crash row) match.
WITH seg AS (
  SELECT * FROM road_sections
  WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
),
crash AS (
  SELECT c.*, r.LRSID
  FROM crash_reports c
  JOIN road_sections r ON c.HWYSectionsAK = r.HWYSectionsSK
  WHERE upper(trim(c.IsIntersection)) = 'NO'
    AND c.LogMile IS NOT NULL
    AND c.DateSK BETWEEN 20180101 AND 20221231
    AND length(r.LRSID) = 18 AND substring(r.LRSID, 15, 1) IN ('1', '2')
)
SELECT s.HWYSectionsSK, s.LRSID AS SegmentLRSID, c.StateCaseNumber, c.CrashSeverityCode,
  c.LRSID AS CrashLRSID, c.LogMile, c.DateSK
FROM seg s
JOIN crash c
  ON substring(s.LRSID, 1, 14) = substring(c.LRSID, 1, 14)
 AND substring(s.LRSID, 16) = substring(c.LRSID, 16)
 AND c.LogMile BETWEEN s.BeginLogMile AND s.EndLogMile
