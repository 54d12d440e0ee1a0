-- Customers, orders and revenue per normalized customer country.
select d.country, count(distinct f.customer_id) as customers, count(distinct f.order_id) as total_orders,
       cast(sum(f.gross_revenue) as decimal(34,2)) as total_revenue
from fact_orders f
left join dim_customers d on f.customer_id = d.customer_id
group by d.country
