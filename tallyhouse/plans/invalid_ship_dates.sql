-- Shipments delivered strictly before shipping, in raw history and in staging.
select 'raw' as scope, count(*) filter (where delivered_date < shipped_date) as violations from raw_shipping
union all
select 'staging', count(*) filter (where delivered_date < shipped_date) from clean_shipping
