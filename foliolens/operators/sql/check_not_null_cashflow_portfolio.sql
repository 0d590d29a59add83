-- Cashflow rows without a portfolio.
select * from cashflows where portfolio_id is null
