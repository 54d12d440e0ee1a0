-- Rows shown by the six staging views and the four mart tables.
select 'stg_orders' as object_name, 'view' as kind, count(*) as row_count from clean_orders
union all select 'stg_customers', 'view', count(*) from clean_customers
union all select 'stg_products', 'view', count(*) from clean_products
union all select 'stg_shipping', 'view', count(*) from clean_shipping
union all select 'stg_payments', 'view', count(*) from clean_payments
union all select 'stg_web_events', 'view', count(*) from clean_web_events
union all select 'dim_customers', 'table', count(*) from dim_customers
union all select 'dim_products', 'table', count(*) from dim_products
union all select 'fact_orders', 'table', count(*) from fact_orders
union all select 'fct_daily_sales', 'table', count(*) from daily_sales
