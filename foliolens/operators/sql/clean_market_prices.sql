-- One price per security and date: the latest created_at, then the larger price.
with ranked as (
    select *, row_number() over (partition by security_id, price_date
        order by created_at desc, close_price desc nulls last) as rn
    from market_prices
)
select security_id, price_date, close_price, volume from ranked where rn = 1
