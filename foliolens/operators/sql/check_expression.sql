-- Positions with a negative market value or quantity.
select position_id, portfolio_id, security_id, position_date, quantity, market_value_usd
from positions_daily where not (market_value_usd >= 0 and quantity >= 0)
