-- Fixed-scale return, return in dollars, neighbouring NAVs and series length.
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
select portfolio_id, valuation_date, nav_usd,
    (round(r, 8) + 0.0)::decimal(18,8) as daily_return,
    (round(r * nav_usd::double, 2) + 0.0)::decimal(18,2) as daily_return_usd,
    lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav_usd,
    lead(nav_usd) over (partition by portfolio_id order by valuation_date) as next_nav_usd,
    count(*) over (partition by portfolio_id) as trading_days
from ret
