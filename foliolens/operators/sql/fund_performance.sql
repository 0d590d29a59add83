-- Daily value, pnl, return and trailing risk of each fund.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), returns as (
    select portfolio_id, valuation_date, nav_usd,
        lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav_usd
    from cut where rn = 1
), days as (
    select p.fund_id, r.valuation_date, count(*) as portfolio_count, sum(nav_usd) as fund_nav_usd,
        coalesce(sum(nav_usd - prev_nav_usd) filter (prev_nav_usd > 0), 0) as fund_pnl,
        coalesce(sum(prev_nav_usd) filter (prev_nav_usd > 0), 0) as opening_nav_usd
    from returns r left join portfolios p using (portfolio_id) group by all
), rolled as (
    select *, coalesce(fund_pnl::double / nullif(opening_nav_usd, 0)::double, 0.0) as fund_return from days
)
select *, sum(fund_return) over w as return_90d, stddev_samp(fund_return) over w as volatility_90d
from rolled window w as (partition by fund_id order by valuation_date rows between 89 preceding and current row)
