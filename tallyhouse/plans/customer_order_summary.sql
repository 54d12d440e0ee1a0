-- Per ordering customer: orders, revenue, first and last order time, current segment.
select f.customer_id, any_value(d.customer_segment) as customer_segment,
       count(distinct f.order_id) as orders, cast(sum(f.gross_revenue) as decimal(34,2)) as total_revenue,
       min(f.order_timestamp) as first_order_at, max(f.order_timestamp) as last_order_at
from fact_orders f
left join dim_customers d on f.customer_id = d.customer_id
where f.customer_id is not null
group by f.customer_id
