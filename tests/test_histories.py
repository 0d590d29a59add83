"""Warehouse time, restated months, flow-adjusted returns and SQL versions against plain Python over the whole tables."""

import datetime as dt
import re
from collections import defaultdict
from statistics import median

import pytest

from foliolens.plans import performance, runs
from foliolens.sources.tables import read_source_table


@pytest.fixture(params=["sf0.01", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


def merged(spans):
    """The union of half-open spans as sorted spans that do not touch."""
    out = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def test_warehouse_days_add_up_its_log(spark, location):
    day = 86_400 * 10**6
    by_size = defaultdict(list)
    for r in read_source_table(spark, location, "query_history").selectExpr("warehouse_size", "unix_micros(started_at) AS at", "elapsed_ms").collect():
        by_size[r.warehouse_size].append((r.at, r.at + 1000 * max(r.elapsed_ms or 0, 0)))
    want = {}
    for size, queries in by_size.items():
        busy, up = merged(queries), merged([(a, b + 60 * 10**6) for a, b in queries])
        for d in {x // day for a, b in up for x in range(a, b + day, day) if x // day <= (b - 1) // day}:
            lo, hi = d * day, (d + 1) * day

            def inside(spans):
                return sum(max(min(b, hi) - max(a, lo), 0) for a, b in spans)

            today = [(max(a, lo), b) for a, b in queries if a < hi and b > lo and b > a]
            peak = max((sum(a <= at < b for a, b in today) for at, _ in today), default=0)
            want[size, d] = (sum(lo <= a < hi for a, _ in queries), inside(busy) / 10**6, inside(up) / 10**6, peak, sum(lo <= a < hi for a, _ in up))
    got = runs.warehouse_uptime(spark, location).collect()
    assert len(got) == len(want) > 100
    for r in got:
        key = r.warehouse_size, (r.day - dt.date(1970, 1, 1)).days
        assert (r.queries, r.busy_seconds, r.up_seconds, r.peak_queries, r.restarts) == want[key]
        assert r.idle_seconds == pytest.approx(r.up_seconds - r.busy_seconds)


def month_after(d):
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def test_restated_months_compare_both_views(spark, location):
    rows = defaultdict(dict)
    for r in read_source_table(spark, location, "valuations").collect():
        rows[r.portfolio_id][r.valuation_id] = r
    want = {}
    for portfolio, found in rows.items():
        found = list(found.values())
        for month in {r.valuation_date.replace(day=1) for r in found}:
            after = month_after(month)
            views = []
            for known in ([r for r in found if r.created_at.date() < after], found):
                known = sorted((r for r in known if r.nav_usd is not None), key=lambda r: (r.valuation_date, r.created_at, r.valuation_id))
                nav = next((r.nav_usd for r in reversed(known) if month <= r.valuation_date < after), None)
                base = next((r.nav_usd for r in reversed(known) if r.valuation_date < month), None)
                views.append((nav, base, float(nav) / float(base) - 1 if nav is not None and base is not None and base > 0 else None))
            if views[1][0] is None:
                continue
            late = sum(month <= r.valuation_date < after and r.created_at.date() >= after for r in found)
            status = "MISSING" if views[0][0] is None else "RESTATED" if views[0][:2] != views[1][:2] else "UNCHANGED"
            want[portfolio, month] = (views[0][0], views[1][0], late, status, views[0][2], views[1][2])
    got = performance.restatement_impact(spark, location).collect()
    assert len(got) == len(want) > 50
    for r in got:
        w = want[r.portfolio_id, r.month]
        assert (r.reported_nav_usd, r.current_nav_usd, r.late_rows, r.status) == w[:4]
        assert (r.reported_return, r.current_return) == (pytest.approx(w[4]), pytest.approx(w[5]))
    assert {r.status for r in got} >= {"RESTATED", "UNCHANGED"}


def test_monthly_returns_are_adjusted_for_flows(spark, location):
    navs, flows = defaultdict(list), defaultdict(list)
    for r in performance.daily_returns(spark, location).filter("nav_usd > 0").collect():
        navs[r.portfolio_id].append((r.valuation_date, r.nav_usd))
    for r in read_source_table(spark, location, "cashflows").collect():
        if r.cashflow_type in ("CONTRIBUTION", "DISTRIBUTION") and (r.currency or "").strip().upper() == "USD":
            flows[r.portfolio_id].append((r.cashflow_date, r.amount or 0))
    want = {}
    for portfolio, days in navs.items():
        days.sort()
        for (before, prior), (day, nav) in zip(days, days[1:], strict=False):
            paid = sum(amount for date, amount in flows[portfolio] if before < date <= day)
            opening, _, growth, gains = want.get((portfolio, day.replace(day=1)), (prior, None, 1.0, 0))
            gain = nav - prior - paid
            want[portfolio, day.replace(day=1)] = (opening, nav, growth * (1 + float(gain) / float(prior)), gains + gain)
    got = performance.time_weighted_returns(spark, location).collect()
    assert len(got) == len(want) > 50
    for r in got:
        opening, closing, growth, gain = want[r.portfolio_id, r.month]
        assert (r.opening_nav_usd, r.closing_nav_usd, r.gain) == (opening, closing, gain)
        assert r.opening_nav_usd + r.contributions + r.distributions + r.gain == r.closing_nav_usd
        if r.month_return is not None:
            assert r.month_return == pytest.approx(growth - 1)


def test_sql_versions_are_judged_over_all_their_runs(spark, location):
    versions = defaultdict(lambda: defaultdict(dict))
    for r in read_source_table(spark, location, "model_runs").collect():
        if r.status == "success" and (r.execution_time_seconds or 0) > 0:
            versions[r.pipeline, r.model_name][r.compiled_sql][r.run_id] = r
    got = {(r.pipeline, r.model_name, r.version): r for r in runs.sql_rewrites(spark, location).collect()}
    assert len(got) == sum(map(len, versions.values()))
    for (pipeline, model), texts in versions.items():
        before = None
        for i, (sql, found) in enumerate(sorted(texts.items(), key=lambda x: (min(r.started_at for r in x[1].values()), x[0])), 1):
            r, used = got[pipeline, model, i], list(found.values())
            time = median(x.execution_time_seconds for x in used)
            hashes = {x.output_hash.lower() for x in used if x.output_hash and re.fullmatch("[0-9a-fA-F]{32}", x.output_hash)}
            assert (r.compiled_sql, r.run_count, r.median_time_seconds) == (sql, len(used), pytest.approx(time))
            if before is None:
                assert (r.verdict, r.output_kept, r.time_change_pct) == ("FIRST", None, None)
            else:
                assert r.output_kept == (bool(hashes & before[1]) if hashes and before[1] else None)
                assert r.verdict == ("NOISE" if round(abs(time - before[0]), 6) < 0.5 else "FASTER" if time < before[0] else "SLOWER")
            before = time, hashes
