-- Daily orders, revenue and average order value per current customer segment.
select f.order_date, d.customer_segment,
       count(f.order_id) as total_orders,
       cast(sum(f.gross_revenue) as decimal(34,2)) as total_revenue,
       cast(cast(case when count(f.gross_revenue) = 0 then null
                 else sign(sum(f.gross_revenue)) * ((abs(cast(sum(f.gross_revenue) * 100 as hugeint)) * 20000 + count(f.gross_revenue))
                       // (2 * count(f.gross_revenue))) end as decimal(38,0)) * 0.000001::decimal(7,6) as decimal(28,6)) as avg_order_value
from fact_orders f
left join dim_customers d on f.customer_id = d.customer_id
group by all
