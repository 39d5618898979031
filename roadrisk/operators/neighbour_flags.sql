-- Whether each local section may merge with its touching previous and next
-- section at 2.5 percent tolerance.
WITH local AS (
  SELECT r.*, p.ParishDescription
  FROM road_sections r
  JOIN parish_ref p ON r.ParishCode = p.ParishCode
  WHERE r.YEAR = 2022 AND length(r.LRSID) = 18 AND substring(r.LRSID, 15, 1) = '1'
    AND r.ControlSection IS NULL AND r.RoadClassificationCode IN ('103', '104')
),
imputed AS (
  SELECT *,
    coalesce(AADT,
      CASE WHEN lag(EndLogMile) OVER wc = BeginLogMile THEN lag(AADT) OVER wc END,
      CASE WHEN lead(BeginLogMile) OVER wc = EndLogMile THEN lead(AADT) OVER wc END) AS ImputedAADT
  FROM local
  WINDOW wc AS (PARTITION BY LRSID, HighwayClassCode ORDER BY BeginLogMile NULLS FIRST, EndLogMile NULLS FIRST, HWYSectionsSK)
),
flagged AS (
  SELECT *,
    coalesce(
      (CASE WHEN ImputedAADT IS NULL OR ImputedAADT = 0 THEN 0.0
            ELSE abs((lag(ImputedAADT) OVER wr - ImputedAADT) / ImputedAADT) END) < 0.025::DOUBLE
      AND lag(EndLogMile) OVER wr = BeginLogMile
      AND lag(HighwayClassCode) OVER wr = HighwayClassCode, false) AS Behind,
    coalesce(
      (CASE WHEN ImputedAADT IS NULL OR ImputedAADT = 0 THEN 0.0
            ELSE abs((lead(ImputedAADT) OVER wr - ImputedAADT) / ImputedAADT) END) < 0.025::DOUBLE
      AND lead(BeginLogMile) OVER wr = EndLogMile
      AND lead(HighwayClassCode) OVER wr = HighwayClassCode, false) AS Forward
  FROM imputed
  WINDOW wr AS (PARTITION BY LRSID ORDER BY BeginLogMile NULLS FIRST, EndLogMile NULLS FIRST, HWYSectionsSK)
),
runs AS (
  SELECT *,
    CAST(sum(CASE WHEN Behind THEN 0 ELSE 1 END)
         OVER (PARTITION BY LRSID ORDER BY BeginLogMile NULLS FIRST, EndLogMile NULLS FIRST) AS BIGINT) AS RunId
  FROM flagged
)
SELECT HWYSectionsSK, LRSID, ImputedAADT, Behind, Forward
FROM flagged
