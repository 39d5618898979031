-- Per route: its known parish codes and their names, sorted; routes with no
-- known code are absent.
WITH codes AS (
  SELECT DISTINCT LRSID, ParishCode FROM road_sections
  WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104') AND ParishCode IS NOT NULL
)
SELECT c.LRSID,
  list_sort(list_distinct(list(c.ParishCode))) AS ParishCodes,
  list_sort(list_distinct(list(p.ParishDescription))) AS Parishes
FROM codes c
JOIN parish_ref p ON p.ParishCode = c.ParishCode
GROUP BY c.LRSID
