-- Per portfolio and broker: trades, sums, commission rate and first and last trade.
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
), g as (
    select portfolio_id, broker_id, broker_name, count(*)::bigint as trade_count, sum(quantity) as total_quantity,
        sum(trade_value) as total_volume, sum(commission) as total_commission,
        min(trade_date) as first_trade_date, max(trade_date) as last_trade_date
    from tm group by portfolio_id, broker_id, broker_name
)
select portfolio_id, broker_id, broker_name, trade_count, total_quantity, total_volume, total_commission,
    round((total_commission * 100)::double / nullif(total_volume, 0)::double, 4) + 0.0 as commission_rate_pct,
    first_trade_date, last_trade_date
from g
