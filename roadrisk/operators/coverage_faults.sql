-- Gaps and overlaps of the local inventory, cut at every section end and merged again.
WITH covering AS (
  SELECT r.LRSID, r.BeginLogMile, r.EndLogMile
  FROM road_sections r JOIN parish_ref p ON r.ParishCode = p.ParishCode
  WHERE r.YEAR = 2022 AND length(r.LRSID) = 18 AND substring(r.LRSID, 15, 1) = '1' AND r.ControlSection IS NULL
    AND r.RoadClassificationCode IN ('103', '104') AND r.BeginLogMile < r.EndLogMile
),
miles AS (SELECT LRSID, BeginLogMile AS m FROM covering UNION SELECT LRSID, EndLogMile FROM covering),
pieces AS (SELECT LRSID, m AS a, lead(m) OVER (PARTITION BY LRSID ORDER BY m) AS b FROM miles),
counted AS (
  SELECT p.LRSID, a, b, count(c.LRSID) AS n
  FROM pieces p LEFT JOIN covering c ON c.LRSID = p.LRSID AND c.BeginLogMile <= a AND c.EndLogMile >= b
  WHERE b IS NOT NULL GROUP BY p.LRSID, a, b
),
starts AS (SELECT *, CASE WHEN lag(n) OVER (PARTITION BY LRSID ORDER BY a) = n THEN 0 ELSE 1 END AS s FROM counted),
runs AS (SELECT *, sum(s) OVER (PARTITION BY LRSID ORDER BY a) AS run FROM starts),
stretches AS (SELECT LRSID, min(a) AS BeginLogMile, max(b) AS EndLogMile, n AS Sections FROM runs GROUP BY LRSID, run, n HAVING n <> 1),
crashes AS (
  SELECT s.LRSID, c.LogMile FROM crash_reports c JOIN road_sections s ON c.HWYSectionsAK = s.HWYSectionsSK
  WHERE c.DateSK BETWEEN 20180101 AND 20221231 AND upper(trim(c.IsIntersection)) = 'NO'
    AND length(s.LRSID) = 18 AND substring(s.LRSID, 15, 1) IN ('1', '2')
)
SELECT t.LRSID, t.BeginLogMile, t.EndLogMile, t.Sections, count(c.LRSID) AS Reports
FROM stretches t LEFT JOIN crashes c
  ON substring(c.LRSID, 1, 14) = substring(t.LRSID, 1, 14) AND substring(c.LRSID, 16) = substring(t.LRSID, 16)
  AND c.LogMile > t.BeginLogMile AND c.LogMile < t.EndLogMile
GROUP BY t.LRSID, t.BeginLogMile, t.EndLogMile, t.Sections
