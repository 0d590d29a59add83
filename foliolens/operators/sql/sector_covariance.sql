-- Trailing 30-row population covariance of portfolio and sector returns.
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
), pos as (
    select distinct position_id, portfolio_id, security_id, position_date, quantity, market_value_usd
    from positions_daily
), enr as (
    select p.*, s.ticker, s.security_name, s.asset_class, s.sector
    from pos p left join securities s on p.security_id = s.security_id
), lagged as (
    select *, lag(market_value_usd) over (
        partition by security_id order by position_date, portfolio_id, position_id) as prev_value
    from enr
), pr as (
    select *, (market_value_usd - prev_value)::decimal(19,2) as daily_pnl,
        case when prev_value > 0 then (market_value_usd - prev_value)::double / prev_value::double
             else 0.0 end as daily_return
    from lagged
), sr as (
    select portfolio_id, position_date, sector,
        sum(market_value_usd::double * daily_return)
            / nullif(sum(case when daily_return is not null then market_value_usd end), 0)::double as sector_return
    from pr group by 1, 2, 3
), j as (
    select s.portfolio_id, s.position_date, s.sector, t.r as portfolio_return, s.sector_return
    from sr s join ret t on t.portfolio_id = s.portfolio_id and t.valuation_date = s.position_date
)
select portfolio_id, position_date, sector, portfolio_return, sector_return,
    covar_pop(portfolio_return, sector_return) over w as covariance,
    round(100.0 * covar_pop(portfolio_return, sector_return) over w, 6) + 0.0 as covariance_x100
from j window w as (partition by portfolio_id, sector order by position_date rows between 29 preceding and current row)
