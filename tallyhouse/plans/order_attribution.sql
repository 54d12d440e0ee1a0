-- The customer's last click at or before each order; of equal times the greatest event id.
with pairs as (
    select o.order_id, e.event_timestamp, e.session_id, e.traffic_source,
           row_number() over (partition by o.order_id order by e.event_timestamp desc, e.event_id desc nulls last) as n
    from clean_orders o
    join clean_web_events e on o.customer_id = e.customer_id and e.event_timestamp <= o.order_timestamp
)
select o.order_id, o.quantity * o.unit_price - o.discount_amount as gross_revenue,
       p.event_timestamp as touched_at, p.session_id, p.traffic_source
from clean_orders o
left join pairs p on p.order_id is not distinct from o.order_id and p.n = 1
