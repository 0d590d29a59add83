-- Per trade date: trades, distinct portfolios and securities, volume, buys and sells.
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
select trade_date, count(*)::bigint as trade_count, count(distinct portfolio_id)::bigint as distinct_portfolios,
    count(distinct security_id)::bigint as distinct_securities, sum(quantity) as total_quantity,
    sum(trade_value) as total_volume, sum(price)::double / nullif(count(price), 0)::double as avg_price,
    count(*) filter (where trade_type = 'BUY')::bigint as buy_count,
    count(*) filter (where trade_type = 'SELL')::bigint as sell_count
from tm group by trade_date
