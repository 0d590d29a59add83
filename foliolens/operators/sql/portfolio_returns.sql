-- Daily pnl and return of each portfolio from consecutive USD NAVs, with calendar parts.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
           lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
)
select portfolio_id, valuation_date, nav_usd, prev_nav as prev_nav_usd,
    (nav_usd - prev_nav)::decimal(19,2) as daily_pnl,
    case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as daily_return,
    year(valuation_date)::int as year, month(valuation_date)::int as month, quarter(valuation_date)::int as quarter
from series
