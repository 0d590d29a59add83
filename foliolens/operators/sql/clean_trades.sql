-- Trades with a positive quantity, one row per trade id; the settlement amount as commission.
select distinct trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type,
    quantity::decimal(18,2) as quantity, price::decimal(18,2) as price, net_amount::decimal(18,2) as commission
from trades
where quantity > 0
