-- Valuation rows that are not one day after the portfolio's previous row.
select portfolio_id, valuation_date, previous_date from (
    select portfolio_id, valuation_date,
        lag(valuation_date) over (partition by portfolio_id order by valuation_date) as previous_date
    from valuations
) where previous_date is not null and valuation_date <> previous_date + 1
