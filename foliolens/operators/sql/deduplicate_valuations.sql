-- The newest valuation row per portfolio and date.
select valuation_id, portfolio_id, valuation_date, nav, nav_usd, created_at from (
    select *, row_number() over (partition by portfolio_id, valuation_date
        order by created_at desc, valuation_id desc) as rn
    from valuations
) where rn = 1
