-- Input rows staging drops, per table and reason: every row beyond one per key is superseded;
-- a kept first order with quantity <= 0 or NULL, or a kept last payment with a negative or NULL amount, is filtered.
select table_name, reason, rows from (
    select 'source_orders' as table_name, 'superseded' as reason,
           count(*) - count(distinct order_id) - max(case when order_id is null then 1 else 0 end) as rows
    from source_orders
    union all
    select 'source_orders', 'non_positive_quantity', count(*)
    from (select *, row_number() over (partition by order_id order by updated_at) as rn from source_orders)
    where rn = 1 and not coalesce(quantity > 0, false)
    union all
    select 'raw_customers', 'superseded',
           count(*) - count(distinct customer_id) - max(case when customer_id is null then 1 else 0 end)
    from raw_customers
    union all
    select 'raw_products', 'superseded',
           count(*) - count(distinct product_id) - max(case when product_id is null then 1 else 0 end)
    from raw_products
    union all
    select 'raw_shipping', 'superseded',
           count(*) - count(distinct shipping_id) - max(case when shipping_id is null then 1 else 0 end)
    from raw_shipping
    union all
    select 'raw_payments', 'superseded',
           count(*) - count(distinct payment_id) - max(case when payment_id is null then 1 else 0 end)
    from raw_payments
    union all
    select 'raw_payments', 'negative_or_null_amount', count(*)
    from (select *, row_number() over (partition by payment_id order by ingestion_ts desc) as rn from raw_payments)
    where rn = 1 and not coalesce(amount_paid >= 0, false)
    union all
    select 'raw_web_events', 'superseded',
           count(*) - count(distinct event_id) - max(case when event_id is null then 1 else 0 end)
    from raw_web_events
)
where rows > 0
