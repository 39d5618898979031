-- (route, DOTDDistrict) pairs of the 2022 inventory that no 2021 row of the route has.
SELECT DISTINCT a.LRSID, a.DOTDDistrict
FROM road_sections a
WHERE a.YEAR = 2022 AND a.LRSID IS NOT NULL AND a.DOTDDistrict IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM road_sections b
    WHERE b.YEAR = 2021 AND b.LRSID = a.LRSID AND b.DOTDDistrict = a.DOTDDistrict
  )
