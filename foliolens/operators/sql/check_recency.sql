-- Portfolios whose newest valuation is older than five days before 2023-12-29.
select portfolio_id, max(valuation_date) as newest_date from valuations group by portfolio_id
having max(valuation_date) < date '2023-12-29' - 5
