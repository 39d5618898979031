"""Looking up one road."""

from __future__ import annotations

from roadrisk import jobs
from roadrisk.operators import roads

SCHEMA = "LRSID string, HighwayClassCode string, BeginLogMile double, EndLogMile double, SegmentLength double, AADT double"


def test_busiest_route_by_traffic_and_length(spark):
    rows = [
        ("a", "1", 0.0, 2.0, 2.0, 50.0), ("b", "1", 0.0, 0.1, 0.1, 900.0), ("c", "1", 0.0, 1.0, 1.0, 60.0),
        ("c", "2", 1.0, 2.0, 1.0, 40.0), ("d", "1", 0.0, 9.0, 9.0, None), ("e", None, None, None, None, 7.0),
    ]
    sections = spark.createDataFrame(rows, SCHEMA)
    assert roads.busiest_route(sections) == "a"  # as much as c, and first by ID
    assert roads.busiest_route(sections.filter("LRSID > 'a'")) == "c"
    assert roads.busiest_route(sections.filter("LRSID > 'c'")) is None


def test_lookup_by_class_and_route(spark):
    rows = [("a", c, b, b + 1, 1.0, 5.0) for c in ("1", "2", None) for b in (3.0, 1.0, 2.0)] + [("b", "1", 0.0, 1.0, 1.0, 5.0)]
    sections = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert roads.lookup_segments(sections).count() == 10
    assert roads.lookup_segments(sections, hwy_class=1).count() == 4
    found = roads.order_by_location(roads.lookup_segments(sections, "1", "a")).collect()
    assert [r.BeginLogMile for r in found] == [1.0, 2.0, 3.0]
    by_class = roads.order_by_location(roads.lookup_segments(sections, route="a"), with_class=True).collect()
    assert [(r.HighwayClassCode, r.BeginLogMile) for r in by_class] == [(c, b) for c in (None, "1", "2") for b in (1.0, 2.0, 3.0)]


def test_a_road_by_its_id(spark, small):
    route = jobs.local_roads(spark, small).agg({"LRSID": "min"}).first()[0]
    found = jobs.busiest_road(spark, small, route).collect()
    assert found and {r.LRSID for r in found} == {route}
    assert [r.BeginLogMile for r in found] == sorted(r.BeginLogMile for r in found)
