-- Scorable sections with scores plus NULL-traffic sections with totals only.
WITH RECURSIVE counts AS (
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
),
shapes AS (
  SELECT DISTINCT od AS a, p
  FROM (SELECT TL_OD AS od FROM spf_coefficients UNION ALL SELECT FI_OD FROM spf_coefficients) o,
       (VALUES (0.2), (0.8)) v(p)
  WHERE od > 0
),
bisect(a, p, lo, hi, step) AS (
  -- bisection on log(x) of P(a, x) = p, with P from its power series
  SELECT a, p, -690.0::DOUBLE, ln(a + 10.0 * sqrt(a) + 20.0), 0 FROM shapes
  UNION ALL
  SELECT a, p,
    CASE WHEN pm < p THEN (lo + hi) / 2 ELSE lo END,
    CASE WHEN pm < p THEN hi ELSE (lo + hi) / 2 END,
    step + 1
  FROM (
    SELECT b.*,
      (SELECT sum(exp((b.a + n) * ((b.lo + b.hi) / 2) - exp((b.lo + b.hi) / 2) - lgamma(b.a + n + 1)))
       FROM range(0, 400) t(n)) AS pm
    FROM bisect b
    WHERE b.step < 120
  ) s
),
quantiles AS (
  SELECT a, p, exp(hi) AS q FROM bisect WHERE step = 120
),
limits AS (
  SELECT x.*,
    CASE WHEN x.rate_TL > 0 AND x.TL_OD > 0 THEN x.rate_TL / x.TL_OD * tl.q END AS PSI_Limit_TL_Low,
    CASE WHEN x.rate_TL > 0 AND x.TL_OD > 0 THEN x.rate_TL / x.TL_OD * th.q END AS PSI_Limit_TL,
    CASE WHEN x.rate_FI > 0 AND x.FI_OD > 0 THEN x.rate_FI / x.FI_OD * fl.q END AS PSI_Limit_FI_Low,
    CASE WHEN x.rate_FI > 0 AND x.FI_OD > 0 THEN x.rate_FI / x.FI_OD * fh.q END AS PSI_Limit_FI
  FROM excess x
  LEFT JOIN quantiles tl ON tl.a = x.TL_OD AND tl.p = 0.2
  LEFT JOIN quantiles th ON th.a = x.TL_OD AND th.p = 0.8
  LEFT JOIN quantiles fl ON fl.a = x.FI_OD AND fl.p = 0.2
  LEFT JOIN quantiles fh ON fh.a = x.FI_OD AND fh.p = 0.8
),
graded AS (
  SELECT *,
    CASE WHEN Y IS NULL THEN ''
         WHEN Expected_TL > PSI_Limit_TL THEN 'LOSS 4'
         WHEN Expected_TL > PredTLpMpY THEN 'LOSS 3'
         WHEN Expected_TL > PSI_Limit_TL_Low THEN 'LOSS 2'
         ELSE 'LOSS 1' END AS TL_LOSS,
    CASE WHEN Y IS NULL THEN ''
         WHEN Expected_FI > PSI_Limit_FI THEN 'LOSS 4'
         WHEN Expected_FI > PredFIpMpY THEN 'LOSS 3'
         WHEN Expected_FI > PSI_Limit_FI_Low THEN 'LOSS 2'
         ELSE 'LOSS 1' END AS FI_LOSS
  FROM limits
),
missing AS (
  SELECT l.HWYSectionsSK, l.SegmentLength,
    CAST(coalesce(k.tl, 0) AS BIGINT) AS TL_5y,
    CAST(coalesce(k.fi, 0) AS BIGINT) AS FI_5y
  FROM road_sections l
  LEFT JOIN counts k ON k.HWYSectionsAK = l.HWYSectionsSK
  WHERE l.YEAR = 2022 AND length(l.LRSID) = 18 AND substring(l.LRSID, 15, 1) = '1'
    AND l.ControlSection IS NULL AND l.RoadClassificationCode IN ('103', '104')
    AND l.AADT IS NULL
)
SELECT HWYSectionsSK, 'scorable' AS Exposure, TL_5y, FI_5y,
  CAST(TL_5y AS DOUBLE) / 5 AS TLCpY,
  CAST(TL_5y AS DOUBLE) / 5 / SegmentLength AS TLCpMpY,
  PredTL, TL_LOSS
FROM graded
UNION ALL
SELECT HWYSectionsSK, 'missing', TL_5y, FI_5y,
  CAST(TL_5y AS DOUBLE) / 5,
  CASE WHEN SegmentLength > 0 THEN CAST(TL_5y AS DOUBLE) / 5 / SegmentLength END,
  NULL, NULL
FROM missing
