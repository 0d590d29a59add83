-- Holdings whose market value never changes.
select portfolio_id, security_id, min(market_value_usd) as market_value_usd from positions_daily
group by portfolio_id, security_id having count(distinct market_value_usd) = 1
