-- Per portfolio, staged cashflows must have fewer rows than raw cashflows.
with a as (select portfolio_id, count(*) as c from cashflows where amount <> 0 group by 1),
b as (select portfolio_id, count(*) as c from cashflows group by 1), j as (
    select case when a.c is not null then a.portfolio_id else b.portfolio_id end as portfolio_id,
        coalesce(a.c, 0)::bigint as count_a, coalesce(b.c, 0)::bigint as count_b
    from a full join b on a.portfolio_id is not distinct from b.portfolio_id
)
select *, (case when count_a > count_b then count_a - count_b when count_a = count_b then 1 end)::bigint as excess
from j where count_a >= count_b
