-- Per security: trades, distinct portfolios and brokers, volume and price statistics.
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
)
select security_id, ticker, security_name, sector, count(*)::bigint as trade_count,
    count(distinct portfolio_id)::bigint as distinct_portfolios, count(distinct broker_id)::bigint as distinct_brokers,
    sum(quantity) as total_quantity, sum(trade_value) as total_value, sum(commission) as total_commission,
    sum(price)::double / nullif(count(price), 0)::double as avg_price, min(price) as min_price, max(price) as max_price,
    round(stddev_pop(price), 4) + 0.0 as price_volatility
from tm group by security_id, ticker, security_name, sector
