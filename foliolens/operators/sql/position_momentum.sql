-- Summed holding returns over 5, 20 and 90 rows, value change and momentum label.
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
), m as (
    select *, sum(daily_return) over (partition by portfolio_id, security_id order by position_date, position_id rows between 4 preceding and current row) as m5, sum(daily_return) over (partition by portfolio_id, security_id order by position_date, position_id rows between 19 preceding and current row) as m20,
        sum(daily_return) over (partition by portfolio_id, security_id order by position_date, position_id rows between 89 preceding and current row) as m90
    from hr
)
select position_id, portfolio_id, security_id, position_date, daily_return,
    round(m5, 8) + 0.0 as momentum_5d, round(m20, 8) + 0.0 as momentum_20d, round(m90, 8) + 0.0 as momentum_90d,
    round(100.0 * (m5), 4) + 0.0 as momentum_5d_pct, round(100.0 * (m20), 4) + 0.0 as momentum_20d_pct, round(100.0 * (m90), 4) + 0.0 as momentum_90d_pct,
    case when prev_value > 0 then round((market_value_usd - prev_value)::double / prev_value::double, 8) + 0.0 end as value_change,
    case when m90 > 0.10 then 'STRONG_POSITIVE' when m90 > 0.05 then 'POSITIVE' when m90 > -0.05 then 'NEUTRAL'
         when m90 > -0.10 then 'NEGATIVE' else 'STRONG_NEGATIVE' end as momentum_label
from m
