-- Month-, quarter- and year-to-date summed returns with ISO week and weekday.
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
), s as (
    select portfolio_id, valuation_date, r, sum(r) over (partition by portfolio_id, date_trunc('month', valuation_date) order by valuation_date rows between unbounded preceding and current row) as m, sum(r) over (partition by portfolio_id, date_trunc('quarter', valuation_date) order by valuation_date rows between unbounded preceding and current row) as q, sum(r) over (partition by portfolio_id, date_trunc('year', valuation_date) order by valuation_date rows between unbounded preceding and current row) as y
    from ret
)
select portfolio_id, valuation_date, r as daily_return,
    round(m, 8) + 0.0 as mtd_return, round(q, 8) + 0.0 as qtd_return, round(y, 8) + 0.0 as ytd_return,
    round(100.0 * (m), 4) + 0.0 as mtd_return_pct, round(100.0 * (q), 4) + 0.0 as qtd_return_pct, round(100.0 * (y), 4) + 0.0 as ytd_return_pct,
    weekofyear(valuation_date)::int as iso_week, dayofweek(valuation_date)::int as weekday,
    dayname(valuation_date) as weekday_name
from s
