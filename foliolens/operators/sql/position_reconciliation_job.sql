-- Change in each holding's quantity between snapshots against the trades booked in between.
with p as (
    select distinct position_id, portfolio_id, security_id, position_date, quantity, market_value_usd from positions_daily
), held as (
    select portfolio_id, security_id, position_date,
        case when count(*) = count(quantity) then sum(quantity) end as quantity
    from p group by all
), spans as (
    select *, lag(position_date) over w as previous_date, lag(quantity) over w as previous_quantity
    from held window w as (partition by portfolio_id, security_id order by position_date)
), t as (
    select distinct trade_id, portfolio_id, security_id, trade_date,
        case when trade_type in ('BUY', 'COVER') then quantity when trade_type in ('SELL', 'SHORT') then -quantity else 0 end as signed
    from trades where quantity > 0
), matched as (
    select s.portfolio_id, s.security_id, s.position_date, s.previous_date, s.quantity, s.previous_quantity,
        coalesce(sum(t.signed), 0) as traded_quantity
    from spans s left join t on t.portfolio_id = s.portfolio_id and t.security_id = s.security_id
        and t.trade_date > s.previous_date and t.trade_date <= s.position_date
    where s.previous_date is not null group by all
)
select *, quantity - previous_quantity - traded_quantity as difference,
    case when quantity - previous_quantity - traded_quantity = 0 then 'MATCHED'
        when quantity - previous_quantity - traded_quantity <> 0 then 'BREAK' else 'UNKNOWN' end as status
from matched
