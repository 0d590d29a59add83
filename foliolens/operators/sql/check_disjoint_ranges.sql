-- Price rows of a security covering the same day.
with r as (
    select security_id, price_date as valid_from, price_date + 1 as valid_to from market_prices
), n as (
    select *, lead(valid_from) over (partition by security_id order by valid_from, valid_to) as next_valid_from from r
), v as (
    select *, case when valid_from is null or valid_to is null then 'null_bound'
                   when not (valid_from < valid_to) then 'lower_not_below_upper'
                   when next_valid_from is not null and not (valid_to <= next_valid_from)
                       then 'next_range_gap_rule_allowed' end as violation
    from n
)
select * from v where violation is not null
