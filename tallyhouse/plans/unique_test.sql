-- Non-NULL key values on two or more rows in the tested models.
select 'stg_orders' as model, 'order_id' as column_name,
       (select count(*) from (select order_id from clean_orders where order_id is not null group by 1 having count(*) > 1)) as failures
union all
select 'stg_customers', 'customer_id',
       (select count(*) from (select customer_id from clean_customers where customer_id is not null group by 1 having count(*) > 1))
union all
select 'stg_products', 'product_id',
       (select count(*) from (select product_id from clean_products where product_id is not null group by 1 having count(*) > 1))
union all
select 'fact_orders', 'order_id',
       (select count(*) from (select order_id from fact_orders where order_id is not null group by 1 having count(*) > 1))
