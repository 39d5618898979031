-- Severity recounts for each requested exact route and closed milepost range.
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
)
SELECT * FROM recounts
