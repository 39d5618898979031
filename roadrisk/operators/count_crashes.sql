-- Study crashes per stand-in segment by severity, zero where none.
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
SELECT s.HWYSectionsSK,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '100' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Fatal,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '101' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Serious,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '102' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Minor,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '103' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Possible,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '104' THEN 1 ELSE 0 END), 0) AS BIGINT) AS PDO,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END), 0) AS BIGINT) AS TotalCrashes
FROM seg s
LEFT JOIN crash c
  ON substring(s.LRSID, 1, 14) = substring(c.LRSID, 1, 14)
 AND substring(s.LRSID, 16) = substring(c.LRSID, 16)
 AND c.LogMile BETWEEN s.BeginLogMile AND s.EndLogMile
GROUP BY s.HWYSectionsSK
