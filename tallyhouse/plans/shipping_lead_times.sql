-- Shipments and average lead times per carrier and warehouse.
select s.carrier, s.warehouse_location, count(*) as shipments,
       avg(s.shipped_date - o.order_date) as avg_days_to_ship,
       avg(case when s.delivered_date >= s.shipped_date then s.delivered_date - s.shipped_date end) as avg_days_to_deliver,
       count(*) filter (where s.delivered_date < s.shipped_date) as invalid_dates
from clean_orders o
join clean_shipping s on o.shipping_id = s.shipping_id
where s.shipped_date is not null
group by all
