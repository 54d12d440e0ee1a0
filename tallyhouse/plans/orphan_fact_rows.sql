-- Fact rows behind relationship failures.
select f.order_id, 'customer_id' as column_name, f.customer_id as value
from fact_orders f
where f.customer_id is not null
  and not exists (select 1 from dim_customers d where d.customer_id = f.customer_id)
union all
select f.order_id, 'product_id', f.product_id
from fact_orders f
where f.product_id is not null
  and not exists (select 1 from dim_products d where d.product_id = f.product_id)
