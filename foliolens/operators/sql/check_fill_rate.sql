-- Asset classes whose securities have a sector less often than 95% of the time.
select * from (
    select asset_class, count(sector)::double / count(*)::double as fill_rate from securities group by asset_class
) where fill_rate < 0.95 or fill_rate > 1
