-- Per portfolio, raw trade rows against trades kept after enrichment.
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
), a as (select portfolio_id, count(*) as c from trades group by 1),
b as (select portfolio_id, count(*) as c from tm group by 1), j as (
    select case when a.c is not null then a.portfolio_id else b.portfolio_id end as portfolio_id,
        coalesce(a.c, 0)::bigint as count_a, coalesce(b.c, 0)::bigint as count_b
    from a full join b on a.portfolio_id is not distinct from b.portfolio_id
)
select *, abs(count_a - count_b)::bigint as difference from j where count_a <> count_b
