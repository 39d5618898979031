-- Travel directions per class: both for a description containing DIVIDED
-- in any case, one otherwise.
SELECT HighwayClassCode, HighwayClass,
  CASE WHEN upper(HighwayClass) LIKE '%DIVIDED%' THEN [1, 2] ELSE [1] END AS Direction
FROM highway_class_ref
