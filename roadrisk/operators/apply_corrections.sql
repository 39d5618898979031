-- Section counts by key with recounts applied where route and both mileposts match.
WITH requests AS (
  SELECT DISTINCT LRSID, BeginLogMile, EndLogMile FROM count_corrections
),
crash AS (
  SELECT c.*, r.LRSID
  FROM crash_reports c
  JOIN road_sections r ON c.HWYSectionsAK = r.HWYSectionsSK
  WHERE r.ControlSection IS NULL
    AND c.CrashYear BETWEEN 2018 AND 2022
    AND upper(trim(c.IsIntersection)) = 'NO'
),
recounts AS (
  SELECT q.LRSID, q.BeginLogMile, q.EndLogMile,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '100' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Fatal,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '101' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Serious,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '102' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Minor,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '103' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Possible,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '104' THEN 1 ELSE 0 END), 0) AS BIGINT) AS PDO,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END), 0) AS BIGINT) AS TotalCrashes
  FROM requests q
  JOIN crash c ON c.LRSID = q.LRSID AND c.LogMile BETWEEN q.BeginLogMile AND q.EndLogMile
  GROUP BY q.LRSID, q.BeginLogMile, q.EndLogMile
),
counts AS (
  SELECT c.HWYSectionsAK,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '100' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Fatal,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '101' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Serious,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '102' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Minor,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '103' THEN 1 ELSE 0 END), 0) AS BIGINT) AS Possible,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode = '104' THEN 1 ELSE 0 END), 0) AS BIGINT) AS PDO,
  CAST(coalesce(sum(CASE WHEN c.CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END), 0) AS BIGINT) AS TotalCrashes
  FROM crash_reports c
  GROUP BY c.HWYSectionsAK
),
seg AS (
  SELECT r.HWYSectionsSK, r.LRSID, r.BeginLogMile, r.EndLogMile,
    coalesce(k.Fatal, 0) AS Fatal, coalesce(k.Serious, 0) AS Serious, coalesce(k.Minor, 0) AS Minor,
    coalesce(k.Possible, 0) AS Possible, coalesce(k.PDO, 0) AS PDO, coalesce(k.TotalCrashes, 0) AS TotalCrashes
  FROM road_sections r
  LEFT JOIN counts k ON k.HWYSectionsAK = r.HWYSectionsSK
  WHERE r.YEAR = 2022 AND r.LRSID IS NOT NULL
)
SELECT s.HWYSectionsSK, s.LRSID, s.BeginLogMile, s.EndLogMile,
  coalesce(q.Fatal, s.Fatal) AS Fatal,
  coalesce(q.Serious, s.Serious) AS Serious,
  coalesce(q.Minor, s.Minor) AS Minor,
  coalesce(q.Possible, s.Possible) AS Possible,
  coalesce(q.PDO, s.PDO) AS PDO,
  coalesce(q.TotalCrashes, s.TotalCrashes) AS TotalCrashes,
  q.LRSID IS NOT NULL AS Corrected
FROM seg s
LEFT JOIN recounts q
  ON s.LRSID = q.LRSID AND s.BeginLogMile = q.BeginLogMile AND s.EndLogMile = q.EndLogMile
