-- Rows with a NULL key in the tested models.
select 'stg_orders' as model, 'order_id' as column_name, count(*) filter (where order_id is null) as failures from clean_orders
union all
select 'stg_customers', 'customer_id', count(*) filter (where customer_id is null) from clean_customers
union all
select 'stg_products', 'product_id', count(*) filter (where product_id is null) from clean_products
union all
select 'fact_orders', 'order_id', count(*) filter (where order_id is null) from fact_orders
