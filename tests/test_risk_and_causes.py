"""Value at risk, funds' rates of return and causes of changed outputs against plain Python over the whole tables."""

import math
from collections import defaultdict

import numpy as np
import pytest

from foliolens.operators.investor_returns import yearly_rate
from foliolens.plans import performance, positions, runs, trading
from foliolens.sources.tables import read_source_table


@pytest.fixture(params=["sf0.01", "odd"])
def location(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_value_at_risk_replays_every_market_day(spark, location):
    closes, moves = defaultdict(list), defaultdict(dict)
    for r in trading.clean_market_prices(spark, location).filter("close_price > 0").collect():
        closes[r.security_id].append((r.price_date, float(r.close_price)))
    for security, days in closes.items():
        days.sort()
        for (_, a), (day, b) in zip(days, days[1:], strict=False):
            moves[security][day] = b / a - 1
    scenarios = sorted({day for found in moves.values() for day in found})
    held = defaultdict(list)
    for r in positions.staged_positions(spark, location).collect():
        held[r.portfolio_id].append(r)
    got = {r.portfolio_id: r for r in positions.value_at_risk(spark, location).collect()}
    assert set(got) == set(held)
    for portfolio, rows in held.items():
        last = max(r.position_date for r in rows)
        now = [(r.security_id, r.market_value_usd or 0) for r in rows if r.position_date == last]
        results = sorted((sum(float(v) * moves[s].get(day, 0) for s, v in now if s in moves), day) for day in scenarios)
        k = math.ceil(len(scenarios) / 20)
        r = got[portfolio]
        assert (r.position_date, r.scenarios) == (last, len(scenarios))
        assert (r.value_usd, r.priced_value_usd) == (sum(v for _, v in now), sum(v for s, v in now if s in moves))
        assert r.var_95 == pytest.approx(-results[k - 1][0], abs=1e-6)
        assert r.var_99 == pytest.approx(-results[math.ceil(len(scenarios) / 100) - 1][0], abs=1e-6)
        assert r.expected_shortfall_95 == pytest.approx(-sum(x for x, _ in results[:k]) / k, abs=1e-6)
        assert r.worst_date == results[0][1]


def test_rates_of_return_settle_all_money(spark, location):
    got = performance.fund_irr(spark, location).collect()
    funds = {r.fund_id for r in performance.fund_performance(spark, location).filter("fund_nav_usd > 0").select("fund_id").distinct().collect()}
    assert {r.fund_id for r in got} == funds
    for r in got:
        assert r.multiple == pytest.approx(float((r.distributed_usd + r.residual_usd) / r.paid_in_usd))
        assert r.irr is None or (r.irr < 0) == (r.multiple < 1)


@pytest.mark.parametrize(
    ("years", "cash", "rate"),
    [([0, 1], [-100, 110], 0.1), ([0, 1, 2], [-100, 0, 400], 1.0), ([0, 2], [-100, 25], -0.5), ([0, 1], [-100, -5], None), ([0, 1, 2], [-100, 330, -242], 0.1), ([0, 1], [-100, 100], 0.0)],
)
def test_the_rate_nearest_zero_is_found(years, cash, rate):
    found = yearly_rate(np.array(years, float), np.array(cash, float))
    assert found == (None if rate is None else pytest.approx(rate, abs=1e-9))


def test_changed_outputs_are_traced_to_changed_sql(spark, location):
    tables = defaultdict(dict)
    for r in read_source_table(spark, location, "model_runs").collect():
        tables[r.run_id][r.model_name] = r
    drifted = {(r.candidate_run, r.model_name): r.baseline_run for r in runs.output_drift(spark, location).collect()}
    got = runs.drift_causes(spark, location).collect()
    assert {(r.candidate_run, r.model_name) for r in got} == set(drifted)
    assert len(got) == len(drifted) > 100
    for r in got:
        new, old = tables[r.candidate_run], tables[r.baseline_run]
        changed = {m for m in new if m in old and new[m].compiled_sql != old[m].compiled_sql}
        sources, ahead = set(), [r.model_name]
        while ahead:
            for other in new[ahead.pop()].depends_on:
                if other in new and other not in sources:
                    sources.add(other)
                    ahead.append(other)
        want = sorted((sources - {r.model_name}) & changed)
        own = r.model_name in changed
        assert (r.own_sql_changed, r.changed_sources) == (own, want)
        assert r.cause == ("BOTH" if own and want else "OWN_SQL" if own else "UPSTREAM_SQL" if want else "DATA")
