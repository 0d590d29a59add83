-- Every day from the first valuation date up to, not including, the last.
select range::date as date_day from range(
    (select min(valuation_date) from valuations)::timestamp,
    (select max(valuation_date) from valuations)::timestamp,
    interval 1 day)
