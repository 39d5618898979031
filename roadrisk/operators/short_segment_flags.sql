-- Very short sections of watched routes and whether they touch their neighbours.
WITH seg AS (
  SELECT *,
    SegmentLength <= 0.0094697 AS short,
    lag(EndLogMile) OVER w AS prev_end,
    lead(BeginLogMile) OVER w AS next_begin
  FROM road_sections
  WHERE YEAR = 2022 AND LRSID IS NOT NULL
  WINDOW w AS (PARTITION BY LRSID ORDER BY BeginLogMile NULLS FIRST, EndLogMile NULLS FIRST, HWYSectionsSK)
),
flags AS (
  SELECT *,
    coalesce(short AND prev_end = BeginLogMile, false) AS Behind,
    coalesce(short AND next_begin = EndLogMile, false) AS Forward
  FROM seg
)
SELECT HWYSectionsSK, LRSID, BeginLogMile, EndLogMile, SegmentLength, Behind, Forward,
  CASE WHEN Forward AND NOT Behind THEN 'START' WHEN Behind AND NOT Forward THEN 'END' ELSE '' END AS SegPos
FROM flags
WHERE short AND LRSID IN (SELECT LRSID FROM route_watchlist)
