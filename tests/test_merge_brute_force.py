"""The segment merge against a plain-Python version of its rule, written
row by row from the definition, on the small and odd tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from roadrisk.plans import screening as S
from roadrisk.sources.tables import Inputs

from .conftest import table_dir
from .helpers import canonical


def _sort_key(row):
    # Unknown mileposts first, then by value; the section key breaks ties.
    def part(v):
        return (0, 0.0) if v is None else (1, v)

    return (part(row["BeginLogMile"]), part(row["EndLogMile"]), row["HWYSectionsSK"])


def brute_force_merge(sections, parishes, tolerance):
    names = {p["ParishCode"]: p["ParishDescription"] for p in parishes}
    local = [
        dict(r, ParishDescription=names[r["ParishCode"]])
        for r in sections
        if r["YEAR"] == 2022 and r["LRSID"] is not None and len(r["LRSID"]) == 18 and r["LRSID"][14] == "1"
        and r["ControlSection"] is None and r["RoadClassificationCode"] in ("103", "104") and r["ParishCode"] in names
    ]
    by_route_class = defaultdict(list)
    for r in local:
        by_route_class[(r["LRSID"], r["HighwayClassCode"])].append(r)
    for rows in by_route_class.values():
        rows.sort(key=_sort_key)
        for i, r in enumerate(rows):
            a = r["AADT"]
            if a is None and i > 0 and rows[i - 1]["EndLogMile"] is not None and rows[i - 1]["EndLogMile"] == r["BeginLogMile"]:
                a = rows[i - 1]["AADT"]
            if a is None and i + 1 < len(rows) and rows[i + 1]["BeginLogMile"] is not None \
                    and rows[i + 1]["BeginLogMile"] == r["EndLogMile"]:
                a = rows[i + 1]["AADT"]
            r["a"] = a
    by_route = defaultdict(list)
    for r in local:
        by_route[r["LRSID"]].append(r)
    segments = defaultdict(list)
    for route, rows in by_route.items():
        rows.sort(key=_sort_key)
        run = 0
        previous_peer = None
        for i, r in enumerate(rows):
            behind = False
            if i > 0:
                p = rows[i - 1]
                if p["EndLogMile"] is not None and p["EndLogMile"] == r["BeginLogMile"] \
                        and p["HighwayClassCode"] is not None and p["HighwayClassCode"] == r["HighwayClassCode"]:
                    if r["a"] is None or r["a"] == 0:
                        behind = True
                    elif p["a"] is not None:
                        behind = abs((p["a"] - r["a"]) / r["a"]) < tolerance
            peer = (r["BeginLogMile"], r["EndLogMile"])
            r["behind"] = behind
            r["peer"] = peer
        # Running count of rows not behind over mileposts, peers sharing it.
        counts = {}
        total = 0
        for r in rows:
            total += 0 if r["behind"] else 1
            counts[r["peer"]] = total
        for r in rows:
            segments[(route, r["HighwayClassCode"], counts[r["peer"]])].append(r)
    out = []
    for (route, cls, _), rows in segments.items():
        known = [r["a"] for r in rows if r["a"] is not None]
        begins = [r["BeginLogMile"] for r in rows if r["BeginLogMile"] is not None]
        ends = [r["EndLogMile"] for r in rows if r["EndLogMile"] is not None]
        lengths = [Decimal(repr(r["SegmentLength"])) for r in rows if r["SegmentLength"] is not None]
        out.append((
            route, route[:3], cls,
            sum(known) / len(known) if known else None,
            min(begins) if begins else None,
            max(ends) if ends else None,
            float(sum(lengths)) if lengths else None,
            len(rows),
            sorted({(r["RouteNameFull"] or "").replace('"', "") for r in rows}),
            sorted({r["ParishCode"] or "" for r in rows}),
            sorted({r["ParishDescription"] or "" for r in rows}),
            sorted({r["DOTDDistrict"] or "" for r in rows}),
        ))
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("tolerance", [0.025, 0.05])
def test_merge_equals_the_rule_applied_row_by_row(spark, data, tolerance):
    from dataclasses import replace

    from roadrisk.config import CURRENT

    t = Inputs(spark, table_dir(data))
    sections = [r.asDict() for r in t.road_sections.collect()]
    parishes = [r.asDict() for r in t.parish_ref.collect()]
    expected = brute_force_merge(sections, parishes, tolerance)
    merged = S.collapse_segments(t.road_sections, t.parish_ref, replace(CURRENT, tolerance=tolerance)).collect()
    assert canonical(merged) == canonical(expected)
