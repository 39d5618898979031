-- Sections of the local road that carries most traffic (vehicles a day times length).
WITH local AS (
{local_roads}
), busiest AS (
    SELECT LRSID
    FROM local
    GROUP BY LRSID
    HAVING sum(CAST(AADT AS BIGINT) * CAST(round(SegmentLength * 1000) AS BIGINT)) IS NOT NULL
    ORDER BY sum(CAST(AADT AS BIGINT) * CAST(round(SegmentLength * 1000) AS BIGINT)) DESC, LRSID
    LIMIT 1
)
SELECT HWYSectionsSK, LRSID, HighwayClassCode, BeginLogMile, EndLogMile, SegmentLength, AADT, RouteNameFull,
       DOTDDistrict, ParishCode, LocationID, YEAR, ControlSection, RoadClassificationCode
FROM local
WHERE LRSID IN (SELECT LRSID FROM busiest)
ORDER BY BeginLogMile, EndLogMile
