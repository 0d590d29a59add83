-- Execution report per trade.
with tp as (
    select distinct trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type, quantity, price, net_amount
    from trades where quantity > 0
), tm as (
    select t.trade_id, t.portfolio_id, t.security_id, s.ticker, s.security_name, s.asset_class, s.sector,
           t.broker_id, b.broker_name, t.trade_date, t.trade_type, t.quantity, t.price, t.net_amount as commission,
           round(t.quantity * t.price, 2)::decimal(38,2) as trade_value,
           round(t.quantity * t.price - t.net_amount, 2)::decimal(38,2) as net_trade_value
    from tp t
    join securities s on t.security_id = s.security_id
    join brokers b on t.broker_id = b.broker_id
), d as (
    select *, sum(price) over w::double / nullif(count(price) over w, 0)::double as day_avg_price,
        min(price) over w as day_min_price, max(price) over w as day_max_price,
        stddev_pop(price) over w as day_price_stddev
    from tm window w as (partition by security_id, trade_date)
), e as (
    select *, (day_max_price - day_min_price)::decimal(19,2) as price_range,
        (price - day_min_price)::double / nullif((day_max_price - day_min_price), 0)::double as x
    from d
)
select trade_id, trade_date, portfolio_id, security_id, trade_type, price, trade_value, commission, day_avg_price,
    price_range, round(x, 8) + 0.0 as execution_percentile,
    round(100.0 * (price::double - day_avg_price) / nullif(day_avg_price, 0), 4) + 0.0 as price_vs_avg_pct,
    case when x > 0.75 then 'POOR' when x > 0.5 then 'FAIR' when x > 0.25 then 'GOOD' else 'EXCELLENT' end
        as execution_rating,
    round((commission * 100)::double / nullif(trade_value, 0)::double, 6) + 0.0 as commission_bps
from e
