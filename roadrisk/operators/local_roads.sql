-- Current local road sections: inventory year 2022, main-line 18-character
-- route ID, no control section, ownership class 103 or 104.
SELECT *
FROM road_sections
WHERE YEAR = 2022
  AND LRSID IS NOT NULL
  AND length(LRSID) = 18
  AND substring(LRSID, 15, 1) = '1'
  AND ControlSection IS NULL
  AND RoadClassificationCode IN ('103', '104')
