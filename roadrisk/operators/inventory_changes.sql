-- What covered each stretch of local road in two inventory years.
WITH covering AS (
  SELECT LRSID, YEAR, HighwayClassCode, BeginLogMile, EndLogMile, AADT FROM road_sections
  WHERE YEAR IN (2021, 2022) AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1' AND ControlSection IS NULL
    AND RoadClassificationCode IN ('103', '104') AND BeginLogMile < EndLogMile
),
miles AS (SELECT LRSID, BeginLogMile AS m FROM covering UNION SELECT LRSID, EndLogMile FROM covering),
pieces AS (SELECT LRSID, m AS a, lead(m) OVER (PARTITION BY LRSID ORDER BY m) AS b FROM miles),
filled AS (
  SELECT p.LRSID, a, b,
    count(*) FILTER (YEAR = 2021) AS n0, count(*) FILTER (YEAR = 2022) AS n1,
    coalesce(list_sort(list(DISTINCT HighwayClassCode) FILTER (YEAR = 2021 AND HighwayClassCode IS NOT NULL)), []) AS c0,
    coalesce(list_sort(list(DISTINCT HighwayClassCode) FILTER (YEAR = 2022 AND HighwayClassCode IS NOT NULL)), []) AS c1,
    sum(AADT * (b - a)) FILTER (YEAR = 2021) AS t0, sum(b - a) FILTER (YEAR = 2021 AND AADT IS NOT NULL) AS l0,
    sum(AADT * (b - a)) FILTER (YEAR = 2022) AS t1, sum(b - a) FILTER (YEAR = 2022 AND AADT IS NOT NULL) AS l1
  FROM pieces p JOIN covering c ON c.LRSID = p.LRSID AND c.BeginLogMile <= a AND c.EndLogMile >= b
  GROUP BY p.LRSID, a, b
),
starts AS (
  SELECT *, CASE WHEN lag(b) OVER w = a AND lag([n0 > 0, n1 > 0]) OVER w = [n0 > 0, n1 > 0] AND lag(c0) OVER w = c0 AND lag(c1) OVER w = c1 THEN 0 ELSE 1 END AS s
  FROM filled WINDOW w AS (PARTITION BY LRSID ORDER BY a)
),
runs AS (SELECT *, sum(s) OVER (PARTITION BY LRSID ORDER BY a) AS run FROM starts)
SELECT LRSID, min(a) AS BeginLogMile, max(b) AS EndLogMile,
  CASE WHEN max(n0) = 0 THEN 'added' WHEN max(n1) = 0 THEN 'removed' WHEN c0 <> c1 THEN 'reclassified' ELSE 'same' END AS Status,
  c0 AS PreviousClasses, c1 AS CurrentClasses, sum(t0) / sum(l0) AS PreviousAADT, sum(t1) / sum(l1) AS CurrentAADT
FROM runs GROUP BY LRSID, run, c0, c1
