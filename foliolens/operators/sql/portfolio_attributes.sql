-- Active portfolios with a type priority.
select portfolio_id, portfolio_name, portfolio_type, fund_id, status,
    (case when portfolio_type = 'EQUITY' then 1 when portfolio_type = 'FIXED_INCOME' then 2
          when portfolio_type = 'BALANCED' then 3 else 4 end)::int as portfolio_type_priority
from portfolios where status = 'ACTIVE'
