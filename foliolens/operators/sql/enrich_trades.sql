-- Staged trades with security and broker attributes; unknown securities and brokers drop out.
with tp as (
    select distinct trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type, quantity, price, net_amount
    from trades where quantity > 0
)
select t.trade_id, t.portfolio_id, t.security_id, s.ticker, s.security_name, s.asset_class, s.sector,
    t.broker_id, b.broker_name, t.trade_date, t.trade_type,
    t.quantity::decimal(18,2) as quantity, t.price::decimal(18,2) as price, t.net_amount::decimal(18,2) as commission
from tp t
join securities s on t.security_id = s.security_id
join brokers b on t.broker_id = b.broker_id
