-- Ten equal-width price buckets over 0 to 500.
select trade_id, price,
    (case when price::double < 0.0 then 0 when price::double >= 500.0 then 11
          else floor((price::double - 0.0) / 50.0) + 1 end)::bigint as bucket
from trades
