-- Each trade's price against its security's last close on or before the trade date.
with t as (
    select distinct trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type, quantity, price, net_amount
    from trades where quantity > 0
), kept as (
    select t.* from t join securities s on t.security_id = s.security_id join brokers b on t.broker_id = b.broker_id
), cut as (
    select security_id, price_date, close_price, row_number() over (
        partition by security_id, price_date order by created_at desc, close_price desc nulls last) as rn
    from market_prices
), closes as (
    select security_id, price_date, close_price from cut where rn = 1 and close_price > 0
), found as (
    select k.*, c.price_date as close_date, c.close_price,
        case when trade_type in ('BUY', 'COVER') then 1 when trade_type in ('SELL', 'SHORT') then -1 end as side
    from kept k asof left join closes c on k.security_id = c.security_id and k.trade_date >= c.price_date
)
select trade_id, portfolio_id, security_id, broker_id, trade_date, trade_type, price, close_date, close_price,
    (trade_date - close_date)::int as price_age_days,
    round((100 * side * (price - close_price))::double / close_price::double, 4) + 0.0 as slippage_pct,
    round(side * quantity * (price - close_price), 2)::decimal(38,2) as slippage_value
from found
