-- Trades without the load stamp, renamed with a prefix.
select trade_id as trd_trade_id, portfolio_id as trd_portfolio_id, security_id as trd_security_id,
    trade_date as trd_trade_date, trade_type as trd_trade_type, quantity as trd_quantity, price as trd_price,
    net_amount as trd_net_amount, broker_id as trd_broker_id
from trades
