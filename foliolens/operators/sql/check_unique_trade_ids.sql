-- Trade ids that occur more than once.
select trade_id, count(*)::bigint as occurrences from trades where trade_id is not null
group by trade_id having count(*) > 1
