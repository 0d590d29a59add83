-- Trades with a positive quantity whose security is unknown.
select trade_id, security_id from trades t
where quantity > 0 and security_id is not null
  and not exists (select 1 from securities s where s.security_id = t.security_id)
