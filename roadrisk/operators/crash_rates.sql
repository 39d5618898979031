-- Five-year totals and crash rates per year and per mile-year of scorable sections.
WITH counts AS (
  SELECT HWYSectionsAK,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102') THEN 1 ELSE 0 END) AS fsm,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103') THEN 1 ELSE 0 END) AS fi,
    sum(CASE WHEN CrashSeverityCode IN ('100', '101', '102', '103', '104') THEN 1 ELSE 0 END) AS tl
  FROM crash_reports
  GROUP BY HWYSectionsAK
),
seg AS (
  SELECT l.*,
    CAST(coalesce(k.tl, 0) AS BIGINT) AS TL_5y,
    CAST(coalesce(k.fi, 0) AS BIGINT) AS FI_5y,
    CAST(coalesce(k.fsm, 0) AS BIGINT) AS FSM_5y,
    s.Y, s.TL_B1, s.TL_B2, s.TL_B3, s.TL_B4, s.TL_OD, s.FI_B1, s.FI_B2, s.FI_B3, s.FI_B4, s.FI_OD
  FROM road_sections l
  LEFT JOIN counts k ON k.HWYSectionsAK = l.HWYSectionsSK
  LEFT JOIN spf_coefficients s ON s.HwyClassCode = l.HighwayClassCode
  WHERE l.YEAR = 2022 AND length(l.LRSID) = 18 AND substring(l.LRSID, 15, 1) = '1'
    AND l.ControlSection IS NULL AND l.RoadClassificationCode IN ('103', '104')
    AND l.AADT > 0 AND l.SegmentLength > 0
)
SELECT HWYSectionsSK, TL_5y, FI_5y, FSM_5y,
  CAST(TL_5y AS DOUBLE) / 5 AS TLCpY,
  CAST(TL_5y AS DOUBLE) / 5 / SegmentLength AS TLCpMpY,
  CAST(FI_5y AS DOUBLE) / 5 AS FICpY,
  CAST(FI_5y AS DOUBLE) / 5 / SegmentLength AS FICpMpY
FROM seg
