-- Report positions: class as a number (other codes after, by text), then location.
SELECT HWYSectionsSK, HighwayClassCode,
  row_number() OVER (ORDER BY
    CASE WHEN regexp_full_match(HighwayClassCode, '[0-9]{1,18}') THEN CAST(HighwayClassCode AS BIGINT) END NULLS LAST,
    CASE WHEN NOT coalesce(regexp_full_match(HighwayClassCode, '[0-9]{1,18}'), false) THEN HighwayClassCode END NULLS LAST,
    LRSID NULLS LAST, BeginLogMile NULLS LAST, EndLogMile NULLS LAST, HWYSectionsSK) AS Position
FROM road_sections
WHERE YEAR = 2022 AND LRSID IS NOT NULL
