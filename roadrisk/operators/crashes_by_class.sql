-- Local sections and their total crashes per class description.
WITH counts AS (
  SELECT HWYSectionsAK,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102') THEN 1 ELSE 0 END) AS fsm,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS fi,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END) AS tl
  FROM crash_reports
  GROUP BY HWYSectionsAK
)
SELECT h.HighwayClass, count(*) AS Sections, CAST(sum(coalesce(k.tl, 0)) AS BIGINT) AS TotalCrashes
FROM (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104')) l
JOIN highway_class_ref h ON h.HighwayClassCode = l.HighwayClassCode
LEFT JOIN counts k ON k.HWYSectionsAK = l.HWYSectionsSK
WHERE h.HighwayClass IS NOT NULL
GROUP BY h.HighwayClass
