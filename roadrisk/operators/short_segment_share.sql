-- Count and share of local sections at most 50 ft and 150 ft long.
WITH local AS (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1'
    AND ControlSection IS NULL AND RoadClassificationCode IN ('103', '104')),
t AS (SELECT * FROM (VALUES (50, 0.0094697), (150, 0.0284091)) v(MaxFeet, miles))
SELECT CAST(t.MaxFeet AS INTEGER) AS MaxFeet,
  CAST((SELECT count(*) FROM local WHERE SegmentLength <= t.miles) AS BIGINT) AS Short,
  CAST((SELECT count(*) FROM local) AS BIGINT) AS Total,
  CASE WHEN (SELECT count(*) FROM local) = 0 THEN NULL
       ELSE CAST((SELECT count(*) FROM local WHERE SegmentLength <= t.miles) AS DOUBLE) / (SELECT count(*) FROM local) END AS Share
FROM t
