-- Portfolios whose status is exactly ACTIVE.
select portfolio_id, portfolio_name, portfolio_type, fund_id, status
from portfolios
where status = 'ACTIVE'
