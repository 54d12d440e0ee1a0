-- Row counts of the six staging tables after a rebuild from full history.
select 'orders_clean' as table_name, count(*) as row_count from clean_orders
union all select 'customers_clean', count(*) from clean_customers
union all select 'products_clean', count(*) from clean_products
union all select 'shipping_clean', count(*) from clean_shipping
union all select 'payments_clean', count(*) from clean_payments
union all select 'web_events_clean', count(*) from clean_web_events
