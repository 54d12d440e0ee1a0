-- Daily orders, revenue and average order value (half-up to six places), NULL date last.
select order_date,
       count(distinct order_id) as total_orders,
       cast(sum(gross_revenue) as decimal(34,2)) as total_revenue,
       cast(cast(case when count(gross_revenue) = 0 then null
                 else sign(sum(gross_revenue)) * ((abs(cast(sum(gross_revenue) * 100 as hugeint)) * 20000 + count(gross_revenue))
                       // (2 * count(gross_revenue))) end as decimal(38,0)) * 0.000001::decimal(7,6) as decimal(28,6)) as avg_order_value
from fact_orders
group by order_date
order by order_date asc nulls last
