-- Fact rows whose non-NULL customer or product has no dimension row.
select 'fact_orders' as model, 'customer_id' as column_name,
       (select count(*) from fact_orders f
        where f.customer_id is not null
          and not exists (select 1 from dim_customers d where d.customer_id = f.customer_id)) as failures
union all
select 'fact_orders', 'product_id',
       (select count(*) from fact_orders f
        where f.product_id is not null
          and not exists (select 1 from dim_products d where d.product_id = f.product_id))
