"""The shortlist against the previous period's, and the one under the earlier rules."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from roadrisk import jobs
from roadrisk.config import CURRENT
from roadrisk.operators import model as M
from roadrisk.plans import screening as S
from roadrisk.sources.tables import Inputs

from .conftest import table_dir

KEY = ["LRSID", "HighwayClassCode", "BeginLogMile", "EndLogMile"]


def ranks(df):
    return {tuple(r[c] for c in KEY): (r.HPSI_Rank, r.FSM_5y, r.FI_LOSS) for r in df.collect()}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_changes_combine_the_shortlists_of_both_periods(spark, data):
    t = Inputs(spark, table_dir(data))
    changes = jobs.hpsi_changes(spark, table_dir(data)).collect()
    current = ranks(jobs.hpsi_list(spark, table_dir(data)))
    cfg = replace(CURRENT, first_date=20170101, last_date=20211231)
    previous = ranks(S.hpsi_list(S.score_list(jobs._segment_table(t, cfg), t.spf_coefficients, cfg), cfg))
    assert len(changes) == len(current.keys() | previous.keys()) > 0
    for r in changes:
        key = tuple(r[c] for c in KEY)
        assert r.Status == ("kept" if key in current and key in previous else "new" if key in current else "dropped")
        assert (r.HPSI_Rank, r.PreviousHPSI_Rank) == tuple(x[key][0] if key in x else None for x in (current, previous))
        if key in current:
            assert (r.FSM_5y, r.FI_LOSS) == current[key][1:]
        if key in previous:
            assert (r.PreviousFSM_5y, r.PreviousFI_LOSS) == previous[key][1:]


def nulls_first(*values):
    return tuple((v is not None, v) for v in values)


def legacy_segments(sections, parishes):
    """Merges local sections by the earlier rules, one by one."""
    routes = defaultdict(list)
    for s in sections:
        routes[s.LRSID].append(s)
    found = defaultdict(list)
    for rows in routes.values():
        order = lambda s: nulls_first(s.BeginLogMile, s.HWYSectionsSK)
        aadt = {}
        for code in {s.HighwayClassCode for s in rows}:
            before = None
            for s in sorted((s for s in rows if s.HighwayClassCode == code), key=order):
                touches = before and before.EndLogMile is not None and before.EndLogMile == s.BeginLogMile
                aadt[s.HWYSectionsSK] = before.AADT if s.AADT is None and touches else s.AADT
                before = s
        before, starts = None, []
        for s in sorted(rows, key=order):
            a = aadt[s.HWYSectionsSK]
            p = aadt[before.HWYSectionsSK] if before else None
            near = a is not None and (a == 0 or (p is not None and abs(p - a) / a < 0.025))
            touches = before and before.EndLogMile is not None and before.EndLogMile == s.BeginLogMile
            if not (touches and before.HighwayClassCode == s.HighwayClassCode and near):
                starts.append(s)
            before = s
        for s in rows:
            run = sum(nulls_first(x.BeginLogMile) <= nulls_first(s.BeginLogMile) for x in starts)
            found[s.LRSID, s.HighwayClassCode, s.RouteNameFull, run].append((s, aadt[s.HWYSectionsSK]))
    for (route, code, name, _), parts in found.items():
        if any(s.ParishCode in parishes for s, _ in parts):
            known = [a for _, a in parts if a is not None]
            ends = [[v for v in (getattr(s, c) for s, _ in parts) if v is not None] for c in ("BeginLogMile", "EndLogMile", "SegmentLength")]
            yield route, code, name, min(ends[0], default=None), max(ends[1], default=None), sum(ends[2]) if ends[2] else None, sum(known) / len(known) if known else None


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_legacy_shortlist_follows_the_earlier_rules(spark, data):
    t = Inputs(spark, table_dir(data))
    crashes = defaultdict(list)
    for c in jobs.study_crashes(spark, table_dir(data)).collect():
        crashes[c.LRSID].append((c.LogMile, c.CrashSeverityCode))
    modelled = {r.HwyClassCode for r in t.spf_coefficients.collect()}
    table = []
    for route, code, name, begin, end, length, aadt in legacy_segments(jobs.local_roads(spark, table_dir(data)).collect(), {p.ParishCode for p in t.parish_ref.collect()}):
        if aadt and aadt > 0 and length and length > 0 and code in modelled:
            inside = [s for mile, s in crashes[route] if None not in (begin, end) and begin <= mile <= end]
            counts = [inside.count(str(k)) for k in range(100, 105)]
            table.append((route, code, name, begin, end, length, aadt, *counts, sum(counts)))
    schema = "LRSID string, HighwayClassCode string, RouteNameFull string, BeginLogMile double, EndLogMile double, SegmentLength double, AADT double"
    schema += "".join(f", {c} long" for c in ("Fatal", "Serious", "Minor", "Possible", "PDO", "TotalCrashes"))
    scored = M.score(spark.createDataFrame(table, schema), t.spf_coefficients).filter("FSM_5y >= 5 and FI_LOSS = 'LOSS 4'").collect()
    expected = {}
    for code in {r.HighwayClassCode for r in scored}:
        own = sorted((r for r in scored if r.HighwayClassCode == code), key=lambda r: (-r.FSM_5y, -round(r.FICr_Delta, 9), r.LRSID, r.BeginLogMile, r.EndLogMile, r.RouteNameFull or ""))
        expected |= {(r.LRSID, code, r.RouteNameFull, r.BeginLogMile, r.EndLogMile): (r.FSM_5y, k + 1) for k, r in enumerate(own)}
    result = jobs.legacy_hpsi_list(spark, table_dir(data), table="legacy_list_check")
    rows = result.collect()
    assert result.columns == jobs.LEGACY_LIST and spark.table("legacy_list_check").count() == len(rows) > 0
    assert {tuple(r[:5]): (r.FSM_5y, r.HPSI_Rank) for r in rows} == expected
