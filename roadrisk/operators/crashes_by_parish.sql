-- Routes and total crashes per combination of parishes a route runs through.
WITH counts AS (
  SELECT HWYSectionsAK,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102') THEN 1 ELSE 0 END) AS fsm,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS fi,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END) AS tl
  FROM crash_reports
  GROUP BY HWYSectionsAK
),
routes AS (
  SELECT l.LRSID,
    list_sort(list_distinct(list(p.ParishDescription))) AS Parishes,
    sum(coalesce(k.tl, 0)) AS tl
  FROM (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104')) l
  JOIN parish_ref p ON p.ParishCode = l.ParishCode
  LEFT JOIN counts k ON k.HWYSectionsAK = l.HWYSectionsSK
  GROUP BY l.LRSID
)
SELECT Parishes, count(*) AS Routes, CAST(sum(tl) AS BIGINT) AS TotalCrashes
FROM routes
GROUP BY Parishes
