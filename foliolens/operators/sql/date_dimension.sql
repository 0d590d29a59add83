-- Calendar attributes of every trade date.
with d as (select distinct trade_date as full_date from trades where trade_date is not null)
select strftime(full_date, '%Y%m%d')::int as date_key, full_date, year(full_date)::int as year,
    quarter(full_date)::int as quarter, month(full_date)::int as month, monthname(full_date) as month_name,
    ceil(dayofyear(full_date) / 7.0)::int as week, dayofweek(full_date)::int as day_of_week,
    dayname(full_date) as day_name,
    case when dayofweek(full_date) in (0, 6) then 1 else 0 end as is_weekend,
    case when full_date = last_day(full_date) then 1 else 0 end as is_month_end,
    case when full_date = last_day(full_date) and month(full_date) in (3, 6, 9, 12) then 1 else 0 end as is_quarter_end
from d
