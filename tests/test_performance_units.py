"""Returns, rolling risk and drawdown on small hand-built valuation series."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from foliolens.functions.columns import rounded
from foliolens.operators import performance as pf
from foliolens.operators import staging as stg
from foliolens.schemas import SOURCES

T0 = dt.datetime(2023, 1, 10, tzinfo=dt.timezone.utc)


def valuations(spark, rows):
    out = []
    for i, (pid, day, nav, created) in enumerate(rows):
        value = None if nav is None else Decimal(str(nav)).quantize(Decimal("0.01"))
        out.append((i + 1, pid, day, value, value, created or T0))
    return spark.createDataFrame(out, SOURCES["valuations"])


def returns_of(spark, rows):
    return pf.portfolio_returns(stg.clean_valuations(valuations(spark, rows)))


def test_rounding_is_half_away_from_zero_on_the_double(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (-0.00001,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(rounded("x", 0).alias("a")).collect()]
    assert got[:2] == [3.0, -3.0]
    got2 = [r[0] for r in df.select(rounded("x", 2)).collect()]
    assert got2[2] == 1.0  # 1.005 is stored just below 1.005
    assert got2[3] == 0.0 and str(got2[3]) == "0.0"
    assert got2[4] == 0.13
    assert got2[5] is None


def test_three_day_example(spark):
    d = [dt.date(2023, 1, 2), dt.date(2023, 1, 3), dt.date(2023, 1, 4)]
    rows = [("P1", d[0], 5_000_000, None), ("P1", d[1], 5_100_000, None), ("P1", d[2], 5_050_000, None)]
    r = returns_of(spark, rows)
    vol = {x.valuation_date: x for x in pf.rolling_volatility(r).collect()}
    assert [vol[x].daily_return for x in d][:2] == [0.0, 0.02]
    assert vol[d[2]].daily_return == pytest.approx(-0.00980392, abs=1e-8)
    assert [vol[x].volatility_30d for x in d] == [0.0, 0.01, 0.01240247]
    dd = {x.valuation_date: x for x in pf.drawdown(r).collect()}
    assert [dd[x].drawdown_pct for x in d] == [0.0, 0.0, -0.00980392]
    assert [dd[x].drawdown_severity for x in d] == ["NO_DRAWDOWN", "NO_DRAWDOWN", "MILD"]
    ex = {x.valuation_date: x for x in pf.executive_summary(r).collect()}
    assert [ex[x].trend for x in d] == ["NEUTRAL", "STRONG", "NEUTRAL"]
    assert [ex[x].risk_level for x in d] == ["VERY_LOW", "LOW", "LOW"]
    assert ex[d[2]].daily_return_pct == -0.9804
    m = {x.valuation_date: x for x in pf.daily_portfolio_metrics(r).collect()}
    assert m[d[2]].daily_return == Decimal("-0.00980392")
    assert m[d[0]].trading_days == 3 and m[d[0]].prev_nav_usd is None and m[d[2]].next_nav_usd is None


def test_restatement_latest_wins_and_null_nav_dropped(spark):
    d1, d2 = dt.date(2023, 1, 2), dt.date(2023, 1, 3)
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("P1", d1, 100, None),
        ("P1", d2, 50, None),
        ("P1", d2, 110, later),  # restated later: this one counts
        ("P1", d2, None, later + dt.timedelta(days=1)),  # no USD NAV: ignored
    ]
    r = {x.valuation_date: x for x in returns_of(spark, rows).collect()}
    assert len(r) == 2
    assert r[d2].nav_usd == Decimal("110.00")
    assert r[d2].daily_return == pytest.approx(0.1)


def test_zero_and_negative_prior_nav_give_zero_return(spark):
    days = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(4)]
    rows = [("P1", days[0], 0, None), ("P1", days[1], 100, None), ("P1", days[2], -5, None), ("P1", days[3], 10, None)]
    r = {x.valuation_date: x for x in returns_of(spark, rows).collect()}
    assert [r[x].daily_return for x in days] == [0.0, 0.0, -1.05, 0.0]
    dd = {x.valuation_date: x for x in pf.drawdown(returns_of(spark, rows)).collect()}
    assert dd[days[0]].drawdown_pct is None  # peak not above 0


def test_one_row_series(spark):
    r = returns_of(spark, [("P9", dt.date(2023, 1, 2), 10, None)])
    perf = pf.portfolio_performance(r).collect()[0]
    assert perf.volatility_90d is None and perf.sharpe_ratio == 0.0 and perf.max_drawdown == 0.0
    assert pf.rolling_volatility(r).collect()[0].volatility_30d == 0.0


def test_long_series_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 420
    navs = np.round(1_000_000 * np.cumprod(1 + rng.normal(0, 0.01, n)), 2)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [("PL", days[i], float(navs[i]), None) for i in range(n)]
    perf = sorted(pf.portfolio_performance(returns_of(spark, rows)).collect(), key=lambda x: x.valuation_date)
    r = np.array([x.daily_return for x in perf])
    for i in (0, 1, 89, 90, 200, 364, 365, 419):
        w90 = r[max(0, i - 89): i + 1]
        w365 = r[max(0, i - 364): i + 1]
        if len(w90) > 1:
            assert perf[i].volatility_90d == pytest.approx(np.std(w90, ddof=1), rel=1e-9)
            assert perf[i].volatility_365d == pytest.approx(np.std(w365, ddof=1), rel=1e-9)
        assert perf[i].max_drawdown == pytest.approx(w365.min())


def test_calendar_month_start_equals_return(spark):
    days = [dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 2, 2)]
    rows = [("P1", d, 100 + i, None) for i, d in enumerate(days)]
    cal = {x.valuation_date: x for x in pf.calendar_performance(returns_of(spark, rows)).collect()}
    first = cal[dt.date(2023, 2, 1)]
    assert first.mtd_return == round(first.daily_return, 8)
    assert first.weekday == 3 and first.weekday_name == "Wednesday"
    assert cal[dt.date(2023, 1, 30)].iso_week == 5
