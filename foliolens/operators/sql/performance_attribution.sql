-- Shares of value and pnl, driver label, rank by absolute pnl and running share.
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
), v as (
    select *, sum(market_value_usd) over (partition by portfolio_id, position_date) as tv, sum(daily_pnl) over (partition by portfolio_id, position_date) as tp,
        rank() over (partition by portfolio_id, position_date order by abs(daily_pnl) desc nulls last) as pnl_rank,
        sum(abs(daily_pnl)) over (partition by portfolio_id, position_date order by abs(daily_pnl) desc nulls last, position_id
            rows between unbounded preceding and current row) as cum_abs,
        sum(abs(daily_pnl)) over (partition by portfolio_id, position_date) as tot_abs
    from pr
), a as (
    select position_id, portfolio_id, position_date, security_id, daily_pnl, daily_return,
        round(market_value_usd::double / nullif(tv, 0)::double, 8) + 0.0 as value_share,
        round(daily_pnl::double / nullif(tp, 0)::double, 8) + 0.0 as pnl_share,
        round(100.0 * (daily_pnl::double / nullif(tv, 0)::double), 4) + 0.0 as return_contribution_pct,
        round((market_value_usd::double / nullif(tv, 0)::double) * daily_return, 8) + 0.0 as weighted_return,
        case when daily_pnl > 0 and daily_return > 0.005 then 'STRONG_GAIN'
             when daily_pnl > 0 and daily_return > 0 then 'POSITIVE'
             when daily_pnl > 0 then 'GAIN_LOW_RETURN'
             when daily_pnl < 0 and daily_return < -0.005 then 'STRONG_LOSS'
             when daily_pnl < 0 then 'LOSS' else 'NEUTRAL' end as driver,
        pnl_rank::bigint as pnl_rank,
        round(cum_abs::double / nullif(tot_abs, 0)::double, 8) + 0.0 as cumulative_pnl_share
    from v
)
select * from a
