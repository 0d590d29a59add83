-- Great-circle distance in kilometres between each order's desk and venue.
with h as (
    select *, pow(sin(radians(venue_latitude - desk_latitude) / 2), 2) + cos(radians(desk_latitude))
        * cos(radians(venue_latitude)) * pow(sin(radians(venue_longitude - desk_longitude) / 2), 2) as a
    from order_routes
)
select route_id, desk_latitude, desk_longitude, venue_latitude, venue_longitude,
    round(2 * 3961.0 * asin(sqrt(least(a, 1.0))) * 1.60934, 6) as distance_km
from h
