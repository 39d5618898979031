"""Crash placement: the binned interval join against a brute-force join,
boundary rules, recounts and corrections."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from roadrisk.config import CURRENT
from roadrisk.operators import crashes as K
from roadrisk.operators.intervals import interval_join

from .builders import crash, crashes_df, route, section, sections_df

POINTS = StructType([StructField("pid", LongType()), StructField("pkey", StringType()), StructField("pos", DoubleType())])
SPANS = StructType(
    [StructField("iid", LongType()), StructField("ikey", StringType()), StructField("lo", DoubleType()), StructField("hi", DoubleType())]
)


def brute_force(points, spans):
    return sorted(
        (p[0], s[0])
        for p in points
        for s in spans
        if p[1] is not None and p[1] == s[1] and p[2] is not None and s[2] is not None and s[3] is not None
        and s[2] <= p[2] <= s[3]
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_binned_join_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["A", "B", None]
    spans = []
    for i in range(120):
        lo = round(rng.uniform(0, 40), 3)
        width = rng.choice([0.0, 0.001, 0.3, 2.0, 35.0])  # 35 miles takes the wide bins
        spans.append((i, rng.choice(keys), lo, round(lo + width, 3)))
    spans.append((999, "A", None, 1.0))
    points = [(j, rng.choice(keys), rng.choice([round(rng.uniform(0, 80), 3), spans[j % 100][2], None])) for j in range(600)]
    out = interval_join(
        spark.createDataFrame(points, POINTS),
        spark.createDataFrame(spans, SPANS),
        point_key="pkey", interval_key="ikey", position="pos", begin="lo", end="hi",
        bin_widths=(0.5, 4.0),
    )
    assert sorted((r.pid, r.iid) for r in out.collect()) == brute_force(points, spans)


def test_shared_boundary_counts_in_both_closed_and_later_half_open(spark):
    segs = sections_df(spark, [section(1, 0.0, 1.0, 100.0), section(2, 1.0, 2.0, 100.0), section(3, 3.0, 4.0, 100.0)])
    roadway = sections_df(spark, [section(10, 0.0, 4.0, 100.0, year=2021), section(11, 0.0, 4.0, 100.0, year=2021, lrsid=route(feature="2"))])
    reports = crashes_df(spark, [
        crash("C1", 10, 1.0),  # shared end of 1 and 2
        crash("C2", 11, 4.0),  # opposite carriageway, on the end of 3 that nothing continues
        crash("C3", 10, 2.0),  # end of 2, not continued
        crash("C4", 10, 2.5),  # in the gap
    ])
    closed = {r.HWYSectionsSK: r.TotalCrashes for r in K.count_crashes(segs, reports, roadway).collect()}
    assert closed == {1: 1, 2: 2, 3: 1}
    half = K.count_crashes(segs, reports, roadway, CURRENT.__class__(bounds="half_open"))
    assert {r.HWYSectionsSK: r.TotalCrashes for r in half.collect()} == {1: 0, 2: 2, 3: 1}
    exact = K.count_crashes(segs, reports, roadway, CURRENT.__class__(crash_match="exact"))
    assert {r.HWYSectionsSK: r.TotalCrashes for r in exact.collect()} == {1: 1, 2: 2, 3: 0}


def test_study_filter_and_severity_counts(spark):
    segs = sections_df(spark, [section(1, 0.0, 1.0, 100.0)])
    reports = crashes_df(spark, [
        crash("A", 1, 0.5, severity="100"),
        crash("A", 1, 0.5, severity="100"),  # received twice: counts twice
        crash("B", 1, 0.5, severity=" 104"),  # padded code counts nowhere
        crash("C", 1, 0.5, intersection="no "),
        crash("D", 1, 0.5, intersection="YES"),
        crash("E", 1, 0.5, date=20171231),
        crash("F", 1, None),
        crash("G", 1, 0.5, severity="999"),
    ])
    row = K.count_crashes(segs, reports, sections_df(spark, [section(1, 0.0, 1.0, 100.0)])).first()
    assert (row.Fatal, row.PDO, row.TotalCrashes) == (2, 1, 3)


def test_corrections_replace_counts_once_and_reject_duplicates(spark):
    table = spark.createDataFrame(
        [(1, route(), 0.0, 1.0, 1, 1, 1, 1, 1, 5), (2, route(), 1.0, 2.0, 0, 0, 0, 0, 0, 0)],
        "HWYSectionsSK bigint, LRSID string, BeginLogMile double, EndLogMile double, Fatal bigint, Serious bigint,"
        " Minor bigint, Possible bigint, PDO bigint, TotalCrashes bigint",
    )
    recount = spark.createDataFrame(
        [(route(), 0.0, 1.0, 0, 0, 0, 0, 2, 2)],
        "LRSID string, BeginLogMile double, EndLogMile double, Fatal bigint, Serious bigint, Minor bigint,"
        " Possible bigint, PDO bigint, TotalCrashes bigint",
    )
    once = K.apply_corrections(table, recount)
    twice = K.apply_corrections(once.drop("Corrected"), recount)
    rows = {r.HWYSectionsSK: (r.TotalCrashes, r.Corrected) for r in once.collect()}
    assert rows == {1: (2, True), 2: (0, False)}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    with pytest.raises(ValueError):
        K.apply_corrections(table, recount.unionByName(recount.withColumn("PDO", F.lit(9))))


def test_hot_section_is_counted_whole(spark):
    # One section carries most reports; pre-aggregation keeps every report.
    segs = sections_df(spark, [section(1, 0.0, 1.0, 100.0), section(2, 1.0, 2.0, 100.0)])
    rows = [crash(f"H{i}", 1, round((i % 997) / 1000, 3)) for i in range(20000)] + [crash("X", 1, 1.5)]
    counts = K.count_crashes(segs, crashes_df(spark, rows), segs)
    assert {r.HWYSectionsSK: r.TotalCrashes for r in counts.collect()} == {1: 20000, 2: 1}


@pytest.mark.parametrize("seed", [11, 12])
def test_half_open_binned_join_equals_brute_force(spark, seed):
    from pyspark.sql.types import BooleanType

    rng = random.Random(seed)
    spans = []
    position = {"A": 0.0, "B": 0.0}
    for i in range(80):
        key = rng.choice(["A", "B"])
        width = rng.choice([0.0, 0.2, 1.0, 30.0])
        lo = round(position[key] + rng.choice([0.0, 0.0, 0.3]), 3)
        spans.append((i, key, lo, round(lo + width, 3)))
        position[key] = round(lo + width, 3)
    starts = {(s[1], s[2]) for s in spans}
    flagged = [s + ((s[1], s[3]) in starts,) for s in spans]
    ends = [s[3] for s in spans] + [s[2] for s in spans]
    points = [(j, rng.choice(["A", "B"]), rng.choice(ends + [round(rng.uniform(0, 200), 3)])) for j in range(500)]
    schema = StructType(SPANS.fields + [StructField("continued", BooleanType())])
    out = interval_join(
        spark.createDataFrame(points, POINTS),
        spark.createDataFrame(flagged, schema),
        point_key="pkey", interval_key="ikey", position="pos", begin="lo", end="hi",
        bounds="half_open", continued="continued", bin_widths=(0.5, 4.0),
    )
    expected = sorted(
        (p[0], s[0]) for p in points for s in flagged
        if p[1] == s[1] and s[2] <= p[2] and (p[2] < s[3] or (p[2] == s[3] and not s[4]))
    )
    assert sorted((r.pid, r.iid) for r in out.collect()) == expected


def test_half_open_bounds_lose_no_crash_at_segments_without_length(spark):
    # Touching segments, three of them without length, and a crash on every end.
    ends = [(1, 0.0, 0.0), (2, 0.0, 3.0), (3, 3.0, 3.0), (4, 3.0, 5.0), (5, 5.0, 5.0)]
    segs = sections_df(spark, [section(k, a, b, 100.0) for k, a, b in ends])
    roadway = sections_df(spark, [section(10, 0.0, 5.0, 100.0, year=2021)])
    reports = crashes_df(spark, [crash(f"C{m}", 10, m) for m in (0.0, 1.0, 3.0, 5.0)])
    counts = K.count_crashes(segs, reports, roadway, replace(CURRENT, bounds="half_open"))
    # Each crash counts once, in the last segment that begins at or before it.
    assert {r.HWYSectionsSK: r.TotalCrashes for r in counts.collect()} == {1: 0, 2: 2, 3: 0, 4: 1, 5: 1}


def test_correction_report_has_every_request(spark):
    segments = spark.createDataFrame(
        [("R", 0.0, 1.0, 4), ("R", 1.0, 2.0, 5), ("S", 0.0, 1.0, 0)], "LRSID string, BeginLogMile double, EndLogMile double, TotalCrashes long"
    )
    requests = segments.drop("TotalCrashes").union(spark.createDataFrame([("R", 0.5, 1.5), ("R", 0.0, 1.0)], "a string, b double, c double")).filter("BeginLogMile < 1")
    recounts = spark.createDataFrame([("R", 0.0, 1.0, 7), ("R", 0.5, 1.5, 3)], segments.schema)
    rows = {tuple(r[:3]): tuple(r[3:]) for r in K.correction_report(segments, requests, recounts).collect()}
    assert rows == {
        ("R", 0.0, 1.0): ("applied", 1, 1, 4, 7),
        ("R", 0.5, 1.5): ("no segment", 0, 2, None, 3),
        ("S", 0.0, 1.0): ("no crash", 1, 1, 0, None),
    }
