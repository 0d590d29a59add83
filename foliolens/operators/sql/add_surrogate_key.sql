-- MD5 key over portfolio, security and date for every position row.
select position_id, portfolio_id, security_id, position_date,
    md5(portfolio_id || '-' || security_id || '-' || strftime(position_date, '%Y-%m-%d')) as position_key
from positions_daily
