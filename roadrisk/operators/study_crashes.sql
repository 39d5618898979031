-- Crash reports usable for the five-year study, with the route of their section.
SELECT c.*, r.LRSID
FROM crash_reports c
JOIN road_sections r ON c.HWYSectionsAK = r.HWYSectionsSK
WHERE upper(trim(c.IsIntersection)) = 'NO'
  AND c.LogMile IS NOT NULL
  AND c.DateSK BETWEEN 20180101 AND 20221231
  AND length(r.LRSID) = 18 AND substring(r.LRSID, 15, 1) IN ('1', '2')
