-- Per portfolio, date and sector: positions, value, quantity and weight.
with pos as (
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
), g as (
    select portfolio_id, position_date, sector, count(*) as position_count,
        sum(market_value_usd) as total_value, sum(quantity) as total_quantity
    from enr group by 1, 2, 3
), alloc as (
    select *, total_value::double / nullif(sum(total_value) over (partition by portfolio_id, position_date), 0)::double as sector_weight from g
)
select portfolio_id, position_date, sector, position_count::bigint as position_count, total_value, total_quantity,
    sector_weight
from alloc
