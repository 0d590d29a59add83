-- Host, path and two named parameters of every page URL.
with r as (
    select page_id, url,
        case when instr(url, '//') > 0 then substr(url, instr(url, '//') + 2) else url end as rest
    from pages
), h as (
    select *, regexp_extract(rest, '^([^/?#]*)', 1) as host from r
), a as (
    select *, substr(rest, length(host) + 1) as after_host from h
)
select page_id, url, host,
    nullif(case when starts_with(after_host, '/') then split_part(substr(after_host, 2), '?', 1) end, '') as path,
    nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') as utm_source,
    nullif(split_part(split_part(url, 'id=', 2), '&', 1), '') as id
from a
