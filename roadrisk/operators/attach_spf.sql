-- Crash-model coefficients of each stand-in segment's class (left join).
SELECT r.HWYSectionsSK, r.HighwayClassCode, s.Y, s.TL_B1, s.TL_B2, s.TL_B3, s.TL_B4, s.TL_OD, s.FI_B1, s.FI_B2, s.FI_B3, s.FI_B4, s.FI_OD
FROM (SELECT * FROM road_sections WHERE YEAR = 2022 AND length(LRSID) = 18 AND substring(LRSID, 15, 1) = '1') r
LEFT JOIN spf_coefficients s ON s.HwyClassCode = r.HighwayClassCode
