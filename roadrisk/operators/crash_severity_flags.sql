-- Five 0/1 severity indicators per crash report; other codes give zeros.
SELECT StateCaseNumber, HWYSectionsAK, CrashSeverityCode,
  CASE WHEN CrashSeverityCode = '100' THEN 1 ELSE 0 END AS Fatal,
  CASE WHEN CrashSeverityCode = '101' THEN 1 ELSE 0 END AS Serious,
  CASE WHEN CrashSeverityCode = '102' THEN 1 ELSE 0 END AS Minor,
  CASE WHEN CrashSeverityCode = '103' THEN 1 ELSE 0 END AS Possible,
  CASE WHEN CrashSeverityCode = '104' THEN 1 ELSE 0 END AS PDO
FROM crash_reports
