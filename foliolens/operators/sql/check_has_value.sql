-- Portfolios whose valuations never carry a USD NAV.
select portfolio_id, count(*)::bigint as row_count from valuations group by portfolio_id having count(nav_usd) = 0
