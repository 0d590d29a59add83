-- Sequence, age, duration, stage and phase of each holding row.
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
), l as (
    select *, row_number() over (partition by portfolio_id, security_id order by position_date, position_id) as rn,
        min(position_date) over (partition by portfolio_id, security_id) as first_d,
        max(position_date) over (partition by portfolio_id, security_id) as last_d,
        lag(quantity) over (partition by portfolio_id, security_id order by position_date, position_id) as prev_qty, lag(market_value_usd) over (partition by portfolio_id, security_id order by position_date, position_id) as prev_mv,
        lead(position_id) over (partition by portfolio_id, security_id order by position_date, position_id) is not null as has_next
    from hpos
)
select position_id, portfolio_id, security_id, position_date, quantity, market_value_usd, rn::bigint as row_number,
    (position_date - first_d)::int as days_held, (last_d - first_d)::int as duration_days,
    case when rn = 1 then 'OPENED' when not has_next then 'CLOSED' when quantity > prev_qty then 'INCREASED'
         when quantity < prev_qty then 'DECREASED' when market_value_usd <> prev_mv then 'REVALUED' else 'HELD' end as stage,
    case when rn <= 5 then 'EARLY' when (position_date - first_d)::double < (last_d - first_d)::double / 2.0 then 'GROWTH'
         when has_next then 'MATURITY' else 'EXIT' end as phase
from l
