-- One valuation per portfolio and date with a USD NAV: latest created_at, then the larger valuation id.
with ranked as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations
    where nav_usd is not null
)
select valuation_id, portfolio_id, valuation_date, nav, nav_usd
from ranked
where rn = 1
