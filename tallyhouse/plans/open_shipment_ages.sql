-- Shipments still shipped or in transit, aged at the run clock 2026-09-01, per carrier and warehouse.
select carrier, warehouse_location, count(*) as open_shipments,
       avg(date '2026-09-01' - shipped_date) as avg_days_open,
       max(date '2026-09-01' - shipped_date) as max_days_open
from clean_shipping
where shipping_status in ('shipped', 'in_transit') and shipped_date is not null
group by all
