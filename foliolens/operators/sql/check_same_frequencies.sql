-- Portfolio row counts in raw valuations against one valuation per portfolio and date.
with cut as (
    select *, row_number() over (
        partition by portfolio_id, valuation_date order by created_at desc, valuation_id desc) as rn
    from valuations where nav_usd is not null
), series as (
    select portfolio_id, valuation_date, nav_usd,
           lag(nav_usd) over (partition by portfolio_id order by valuation_date) as prev_nav
    from cut where rn = 1
), ret as (
    select *, (nav_usd - prev_nav)::decimal(19,2) as pnl,
           case when prev_nav > 0 then (nav_usd - prev_nav)::double / prev_nav::double else 0.0 end as r
    from series
), a as (select portfolio_id, count(*)::bigint as row_count from valuations group by 1),
b as (select portfolio_id, count(*)::bigint as row_count from series group by 1)
select 'a' as side, * from (select * from a except select * from b)
union all
select 'b' as side, * from (select * from b except select * from a)
