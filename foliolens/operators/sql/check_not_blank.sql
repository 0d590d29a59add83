-- Portfolios whose name is empty after trimming spaces.
select portfolio_id, portfolio_name from portfolios where trim(portfolio_name) = ''
