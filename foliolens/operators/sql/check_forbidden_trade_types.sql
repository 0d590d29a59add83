-- Trade types found in the deny list.
select distinct trade_type from trades where trade_type in ('TRANSFER', 'buy', 'Sell ')
