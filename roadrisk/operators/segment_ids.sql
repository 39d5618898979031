-- Numbers 1..N of the 2022 rows with a route, in route and milepost order.
SELECT HWYSectionsSK, LRSID, BeginLogMile, EndLogMile,
  row_number() OVER (ORDER BY LRSID NULLS LAST, BeginLogMile NULLS LAST, EndLogMile NULLS LAST, HWYSectionsSK) AS ID
FROM road_sections
WHERE YEAR = 2022 AND LRSID IS NOT NULL
