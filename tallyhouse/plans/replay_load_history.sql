-- Staging sizes after each daily load: step d sees raw rows loaded on or before d
-- and source orders written on or before d.
with load_dates as (
    select distinct cast(ingestion_ts as date) as d from (
        select ingestion_ts from raw_customers union all select ingestion_ts from raw_products
        union all select ingestion_ts from raw_shipping union all select ingestion_ts from raw_payments
        union all select ingestion_ts from raw_web_events)
),
first_orders as (
    select * from (select *, row_number() over (partition by order_id order by updated_at) as rn from source_orders)
    where rn = 1
),
latest_payments as (
    select d, payment_id, arg_max_null(amount_paid, ingestion_ts) as amount_paid
    from load_dates join raw_payments on cast(ingestion_ts as date) <= d
    group by d, payment_id
)
select d as load_date, 'orders_clean' as table_name,
       (select count(*) from first_orders where cast(updated_at as date) <= d and quantity > 0) as row_count
from load_dates
union all
select d, 'customers_clean', (select count(distinct customer_id) + coalesce(max(case when customer_id is null then 1 else 0 end), 0)
                              from raw_customers where cast(ingestion_ts as date) <= d) from load_dates
union all
select d, 'products_clean', (select count(distinct product_id) + coalesce(max(case when product_id is null then 1 else 0 end), 0)
                             from raw_products where cast(ingestion_ts as date) <= d) from load_dates
union all
select d, 'shipping_clean', (select count(distinct shipping_id) + coalesce(max(case when shipping_id is null then 1 else 0 end), 0)
                             from raw_shipping where cast(ingestion_ts as date) <= d) from load_dates
union all
select d, 'payments_clean', (select count(*) from latest_payments p where p.d = load_dates.d and p.amount_paid >= 0)
from load_dates
union all
select d, 'web_events_clean', (select count(distinct event_id) + coalesce(max(case when event_id is null then 1 else 0 end), 0)
                               from raw_web_events where cast(ingestion_ts as date) <= d) from load_dates
