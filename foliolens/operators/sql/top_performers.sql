-- Per date across portfolios: ranks by return and pnl, trailing 20-row return and tier.
with hpos as (
    select distinct position_id, portfolio_id, security_id, position_date, quantity, market_value_usd
    from positions_daily
), hl as (
    select *, lag(market_value_usd) over (
        partition by portfolio_id, security_id order by position_date, position_id) as prev_value
    from hpos
), hr as (
    select *, (market_value_usd - prev_value)::decimal(19,2) as daily_pnl,
        case when market_value_usd is null then null
             when prev_value > 0 then (market_value_usd - prev_value)::double / prev_value::double
             else 0.0 end as daily_return
    from hl
), k as (
    select *,
        rank() over (partition by position_date order by daily_return desc nulls last) as rd,
        rank() over (partition by position_date order by daily_return asc nulls last) as ra,
        rank() over (partition by position_date order by daily_pnl desc nulls last) as rp,
        sum(daily_return) over (partition by portfolio_id, security_id order by position_date, position_id rows between 19 preceding and current row) as r20,
        row_number() over (partition by position_date order by daily_return desc nulls last, position_id) as best,
        row_number() over (partition by position_date order by daily_return asc nulls last, position_id) as worst
    from hr
)
select position_id, position_date, portfolio_id, security_id, daily_return, daily_pnl,
    rd::bigint as return_rank_desc, ra::bigint as return_rank_asc, rp::bigint as pnl_rank, round(r20, 8) + 0.0 as return_20d,
    case when best <= 5 then 'TOP_5_PERFORMERS' when best <= 10 then 'TOP_10_PERFORMERS'
         when worst <= 5 then 'BOTTOM_5_PERFORMERS' when worst <= 10 then 'BOTTOM_10_PERFORMERS'
         else 'MIDDLE_PERFORMERS' end as tier
from k
