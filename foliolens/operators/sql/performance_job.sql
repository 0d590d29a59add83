-- Daily returns with rolling sample volatility, Sharpe ratio and worst daily return.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
           lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
), ret as (
    select *, (nav_usd - prev_nav)::decimal(19,2) as pnl,
           case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as r
    from series
)
select portfolio_id, valuation_date, nav_usd, prev_nav as prev_nav_usd, pnl as daily_pnl, r as daily_return,
    year(valuation_date)::int as year, month(valuation_date)::int as month, quarter(valuation_date)::int as quarter,
    stddev_samp(r) over w90 as volatility_90d,
    stddev_samp(r) over w365 as volatility_365d,
    case when stddev_samp(r) over w90 > 0 then avg(r) over w90 / stddev_samp(r) over w90 else 0.0 end as sharpe_ratio,
    min(r) over w365 as max_drawdown
from ret
window w90 as (partition by portfolio_id order by valuation_date rows between 89 preceding and current row), w365 as (partition by portfolio_id order by valuation_date rows between 364 preceding and current row)
