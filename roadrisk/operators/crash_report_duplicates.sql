-- Case numbers on more than one row, with their number of distinct rows
-- (all columns compared, NULLs equal).
WITH distinct_rows AS (
  SELECT StateCaseNumber, CrashSeverityCode, HWYSectionsAK, LogMile, DateSK, CrashYear, IsIntersection,
    ReportLoadedAt, count(*) AS copies
  FROM crash_reports
  GROUP BY StateCaseNumber, CrashSeverityCode, HWYSectionsAK, LogMile, DateSK, CrashYear, IsIntersection,
    ReportLoadedAt
)
SELECT StateCaseNumber,
  CAST(sum(copies) AS BIGINT) AS Rows,
  CAST(count(*) AS BIGINT) AS "Distinct",
  count(*) > 1 AS Conflict
FROM distinct_rows
GROUP BY StateCaseNumber
HAVING sum(copies) > 1
