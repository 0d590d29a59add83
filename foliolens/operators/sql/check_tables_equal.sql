-- Symmetric set difference of staged and raw market prices.
with ranked as (
    select *, row_number() over (partition by security_id, price_date
        order by created_at desc, close_price desc nulls last) as rn
    from market_prices
), a as (select security_id, price_date, close_price, volume from ranked where rn = 1),
b as (select security_id, price_date, close_price, volume from market_prices)
select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
union all
select 'b_minus_a' as which_diff, * from (select * from b except select * from a)
