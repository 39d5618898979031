-- Empirical-Bayes expected crash rate and excess over the prediction.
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
),
pred AS (
  SELECT *,
    SegmentLength * 5 * Y * (TL_B4 + TL_B1 * pow(AADT, TL_B2) / (pow(AADT, TL_B2) + pow(TL_B3, TL_B2))) AS PredTL,
    SegmentLength * 5 * Y * (FI_B4 + FI_B1 * pow(AADT, FI_B2) / (pow(AADT, FI_B2) + pow(FI_B3, FI_B2))) AS PredFI,
    Y * (TL_B4 + TL_B1 * pow(AADT, TL_B2) / (pow(AADT, TL_B2) + pow(TL_B3, TL_B2))) AS rate_TL,
    Y * (FI_B4 + FI_B1 * pow(AADT, FI_B2) / (pow(AADT, FI_B2) + pow(FI_B3, FI_B2))) AS rate_FI
  FROM seg
),
eb AS (
  SELECT *,
    PredTL / SegmentLength / 5 AS PredTLpMpY,
    PredFI / SegmentLength / 5 AS PredFIpMpY,
    1.0 / (1.0 + PredTL / (TL_OD * SegmentLength)) AS w_TL,
    1.0 / (1.0 + PredFI / (FI_OD * SegmentLength)) AS w_FI
  FROM pred
),
expected AS (
  SELECT *,
    (w_TL * PredTL + (1 - w_TL) * TL_5y) / SegmentLength / 5 AS Expected_TL,
    (w_FI * PredFI + (1 - w_FI) * FI_5y) / SegmentLength / 5 AS Expected_FI
  FROM eb
),
excess AS (
  SELECT *, Expected_TL - PredTLpMpY AS TLCr_Delta, Expected_FI - PredFIpMpY AS FICr_Delta
  FROM expected
)
SELECT HWYSectionsSK, Expected_TL, TLCr_Delta, Expected_FI, FICr_Delta
FROM excess
