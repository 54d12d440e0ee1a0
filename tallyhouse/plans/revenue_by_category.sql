-- Products ordered, orders, units and revenue per product category.
select d.category, count(distinct f.product_id) as products_ordered, count(distinct f.order_id) as total_orders,
       sum(f.quantity) as units, cast(sum(f.gross_revenue) as decimal(34,2)) as total_revenue
from fact_orders f
left join dim_products d on f.product_id = d.product_id
group by d.category
