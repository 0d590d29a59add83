-- Trades priced outside 0.01 to 1,000,000.
select trade_id, security_id, trade_date, price from trades where price < 0.01 or price > 1000000
