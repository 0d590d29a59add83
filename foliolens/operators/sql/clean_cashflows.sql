-- Staged cashflows: non-zero amounts with an id rebuilt from portfolio, date and sequence.
with kept as (
    select *, row_number() over (partition by portfolio_id, cashflow_date order by cashflow_id) as n
    from cashflows where amount <> 0
)
select cashflow_id as source_cashflow_id,
    portfolio_id || '-' || strftime(cashflow_date, '%Y-%m-%d') || '-' || n::varchar as cashflow_key,
    portfolio_id, cashflow_type, cashflow_date, amount, currency
from kept
