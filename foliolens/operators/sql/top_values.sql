-- The 20 most traded security ids.
select * from (
    select row_number() over (order by trade_count desc, security_id asc nulls last)::int as rank, security_id, trade_count
    from (select security_id, count(*)::bigint as trade_count from trades group by security_id)
) where rank <= 20
