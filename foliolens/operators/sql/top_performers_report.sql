-- Every holding row of each date with security attributes, returns in percent and performance tier.
with hpos as (
    select distinct position_id, portfolio_id, security_id, position_date, quantity, market_value_usd
    from positions_daily
), hl as (
    select *, lag(market_value_usd) over (
        partition by portfolio_id, security_id order by position_date, position_id) as prev_value
    from hpos
), hr as (
    select *,
        case when market_value_usd is null then null
             when prev_value > 0 then (market_value_usd - prev_value)::double / prev_value::double
             else 0.0 end as daily_return
    from hl
), k as (
    select *,
        round(sum(daily_return) over (partition by portfolio_id, security_id order by position_date, position_id
            rows between 19 preceding and current row), 8) + 0.0 as r20,
        row_number() over (partition by position_date order by daily_return desc nulls last, position_id) as best,
        row_number() over (partition by position_date order by daily_return asc nulls last, position_id) as worst
    from hr
)
select k.position_id, k.portfolio_id, k.security_id, s.ticker, s.security_name, s.asset_class, s.sector,
    k.position_date, k.market_value_usd,
    round(100.0 * k.daily_return, 4) + 0.0 as daily_return_pct,
    round(100.0 * k.r20, 4) + 0.0 as return_20d_pct,
    case when best <= 5 then 'TOP_5_PERFORMERS' when best <= 10 then 'TOP_10_PERFORMERS'
         when worst <= 5 then 'BOTTOM_5_PERFORMERS' when worst <= 10 then 'BOTTOM_10_PERFORMERS'
         else 'MIDDLE_PERFORMERS' end as tier
from k left join securities s on k.security_id = s.security_id
