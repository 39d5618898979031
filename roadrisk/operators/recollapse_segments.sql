-- Class 19 merged again: touching rows within 5 % (inclusive) of the earlier
-- row's traffic, or with unknown traffic, form one group.
WITH seg AS (
  SELECT * FROM road_sections WHERE YEAR = 2022 AND HighwayClassCode = '19' AND LRSID IS NOT NULL
),
prev AS (
  SELECT *, lag(AADT) OVER w AS prev_aadt, lag(EndLogMile) OVER w AS prev_end
  FROM seg
  WINDOW w AS (PARTITION BY LRSID ORDER BY BeginLogMile NULLS LAST, EndLogMile NULLS LAST, HWYSectionsSK)
),
starts AS (
  SELECT *,
    CASE WHEN coalesce(prev_end = BeginLogMile AND (
           AADT IS NULL OR prev_aadt IS NULL OR (prev_aadt = 0 AND AADT = 0)
           OR (prev_aadt > 0 AND abs((AADT - prev_aadt) / prev_aadt) <= 0.05::DOUBLE)), false)
         THEN 0 ELSE 1 END AS st
  FROM prev
),
groups AS (
  SELECT *, sum(st) OVER (PARTITION BY LRSID ORDER BY BeginLogMile NULLS LAST, EndLogMile NULLS LAST, HWYSectionsSK
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM starts
)
SELECT LRSID, HighwayClassCode, min(BeginLogMile) AS BeginLogMile, max(EndLogMile) AS EndLogMile,
  CAST(sum(CAST(SegmentLength AS DECIMAL(28, 12))) AS DOUBLE) AS TotalSegmentLength,
  avg(AADT) AS AvgAADT
FROM groups
GROUP BY LRSID, HighwayClassCode, grp
