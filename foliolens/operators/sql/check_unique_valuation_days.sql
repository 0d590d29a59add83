-- Portfolio and date pairs with more than one valuation row.
select portfolio_id, valuation_date, count(*)::bigint as occurrences from valuations
group by portfolio_id, valuation_date having count(*) > 1
