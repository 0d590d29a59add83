-- Failure counts of the declared source tests.
select table_name, column_name, test_name, failures::bigint as failures, failures = 0 as passed from (
    select 'cashflows' as table_name, 'cashflow_id' as column_name, 'unique' as test_name, (select count(*) from (select cashflow_id from cashflows where cashflow_id is not null group by cashflow_id having count(*) > 1)) as failures
    union all select 'cashflows', 'cashflow_id', 'not_null', (select count(*) from cashflows where cashflow_id is null)
    union all select 'cashflows', 'portfolio_id', 'not_null', (select count(*) from cashflows where portfolio_id is null)
    union all select 'portfolios' as table_name, 'portfolio_id' as column_name, 'unique' as test_name, (select count(*) from (select portfolio_id from portfolios where portfolio_id is not null group by portfolio_id having count(*) > 1)) as failures
    union all select 'portfolios', 'portfolio_id', 'not_null', (select count(*) from portfolios where portfolio_id is null)
    union all select 'trades' as table_name, 'trade_id' as column_name, 'unique' as test_name, (select count(*) from (select trade_id from trades where trade_id is not null group by trade_id having count(*) > 1)) as failures
    union all select 'trades', 'trade_id', 'not_null', (select count(*) from trades where trade_id is null)
    union all select 'securities' as table_name, 'security_id' as column_name, 'unique' as test_name, (select count(*) from (select security_id from securities where security_id is not null group by security_id having count(*) > 1)) as failures
    union all select 'securities', 'security_id', 'not_null', (select count(*) from securities where security_id is null)
    union all select 'brokers' as table_name, 'broker_id' as column_name, 'unique' as test_name, (select count(*) from (select broker_id from brokers where broker_id is not null group by broker_id having count(*) > 1)) as failures
    union all select 'brokers', 'broker_id', 'not_null', (select count(*) from brokers where broker_id is null)
    union all select 'positions_daily' as table_name, 'position_id' as column_name, 'unique' as test_name, (select count(*) from (select position_id from positions_daily where position_id is not null group by position_id having count(*) > 1)) as failures
    union all select 'positions_daily', 'position_id', 'not_null', (select count(*) from positions_daily where position_id is null)
    union all select 'valuations' as table_name, 'valuation_id' as column_name, 'unique' as test_name, (select count(*) from (select valuation_id from valuations where valuation_id is not null group by valuation_id having count(*) > 1)) as failures
    union all select 'valuations', 'valuation_id', 'not_null', (select count(*) from valuations where valuation_id is null)
)
