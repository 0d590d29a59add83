-- Portfolios with empty strings as NULL.
select nullif(portfolio_id, '') as portfolio_id, nullif(portfolio_name, '') as portfolio_name,
    nullif(portfolio_type, '') as portfolio_type, nullif(fund_id, '') as fund_id, inception_date,
    nullif(status, '') as status, aum_usd
from portfolios
