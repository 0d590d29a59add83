-- Monthly cashflow totals per portfolio, type and currency.
with kept as (select * from cashflows where amount <> 0), g as (
    select portfolio_id, date_trunc('month', cashflow_date)::date as cashflow_month, cashflow_type, currency,
        count(*)::bigint as transaction_count, sum(amount) as total_amount, min(amount) as min_amount,
        max(amount) as max_amount
    from kept group by 1, 2, 3, 4
)
select portfolio_id, cashflow_month, year(cashflow_month)::int as year, month(cashflow_month)::int as month,
    quarter(cashflow_month)::int as quarter, cashflow_type, currency, transaction_count, total_amount,
    total_amount::double / transaction_count::double as avg_amount, min_amount, max_amount
from g
