-- Not-null, width, order and key violations of inventory and crash reports.
WITH road AS (SELECT count(*) AS n FROM road_sections),
crash AS (SELECT count(*) AS n FROM crash_reports),
sk AS (SELECT HWYSectionsSK, count(*) AS n FROM road_sections WHERE HWYSectionsSK IS NOT NULL GROUP BY 1),
cn AS (SELECT StateCaseNumber, count(*) AS n FROM crash_reports WHERE StateCaseNumber IS NOT NULL GROUP BY 1)
SELECT 'road_sections' AS TableName, 'lrsid_null' AS CheckName,
  (SELECT count(*) FROM road_sections WHERE LRSID IS NULL) AS Violations, (SELECT n FROM road) AS Rows
UNION ALL SELECT 'road_sections', 'lrsid_width',
  (SELECT count(*) FROM road_sections WHERE LRSID IS NOT NULL AND length(LRSID) <> 18), (SELECT n FROM road)
UNION ALL SELECT 'road_sections', 'milepost_null',
  (SELECT count(*) FROM road_sections WHERE BeginLogMile IS NULL OR EndLogMile IS NULL), (SELECT n FROM road)
UNION ALL SELECT 'road_sections', 'milepost_order',
  (SELECT count(*) FROM road_sections WHERE EndLogMile < BeginLogMile), (SELECT n FROM road)
UNION ALL SELECT 'road_sections', 'key_repeat',
  (SELECT coalesce(sum(n), 0) FROM sk WHERE n > 1), (SELECT n FROM road)
UNION ALL SELECT 'crash_reports', 'case_repeat',
  (SELECT coalesce(sum(n), 0) FROM cn WHERE n > 1), (SELECT n FROM crash)
UNION ALL SELECT 'crash_reports', 'section_missing',
  (SELECT count(*) FROM crash_reports c
   WHERE c.HWYSectionsAK IS NULL
      OR NOT EXISTS (SELECT 1 FROM road_sections r WHERE r.HWYSectionsSK = c.HWYSectionsAK)),
  (SELECT n FROM crash)
UNION ALL SELECT 'crash_reports', 'logmile_null',
  (SELECT count(*) FROM crash_reports WHERE LogMile IS NULL), (SELECT n FROM crash)
