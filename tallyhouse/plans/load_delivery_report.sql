-- New, changed, unchanged and repeated rows of each feed and load date.
with versions as (
    select 'raw_customers' as table_name, ingestion_ts, customer_id as key, row(customer_id, first_name, last_name, email, country, signup_date, customer_segment)::varchar as content from raw_customers
    union all
    select 'raw_products' as table_name, ingestion_ts, product_id as key, row(product_id, product_name, category, brand, cost_price, sale_price, is_active)::varchar as content from raw_products
    union all
    select 'raw_shipping' as table_name, ingestion_ts, shipping_id as key, row(shipping_id, order_id, shipped_date, delivered_date, carrier, shipping_status, warehouse_location)::varchar as content from raw_shipping
    union all
    select 'raw_payments' as table_name, ingestion_ts, payment_id as key, row(payment_id, order_id, payment_timestamp, payment_method, payment_status, amount_paid, currency)::varchar as content from raw_payments
    union all
    select 'raw_web_events' as table_name, ingestion_ts, event_id as key, row(event_id, customer_id, session_id, event_type, product_id, event_timestamp, page_url, device_type, traffic_source)::varchar as content from raw_web_events
),
loads as (
    select table_name, ingestion_ts, key, min(content) as content, count(*) as copies from versions where key is not null group by all
),
compared as (
    select *, lag(content) over (partition by table_name, key order by ingestion_ts) as before from loads
),
counts as (
    select table_name, cast(ingestion_ts as date) as load_date, count(*) filter (before is null) as new_rows,
           count(*) filter (before <> content) as changed_rows, count(*) filter (before = content) as unchanged_rows,
           sum(copies - 1) as repeated_rows, 0 as null_key_rows
    from compared group by all
    union all
    select table_name, cast(ingestion_ts as date), 0, 0, 0, 0, count(*) from versions where key is null group by all
    union all
    select t.table_name, cast(d.load_date as date), 0, 0, 0, 0, 0
    from (select distinct table_name from versions) t,
         (select unnest(generate_series(min(cast(ingestion_ts as date)), max(cast(ingestion_ts as date)), interval 1 day)) as load_date from versions) d
)
select table_name, load_date, sum(new_rows + changed_rows + unchanged_rows + repeated_rows + null_key_rows)::bigint as row_count,
       sum(new_rows)::bigint as new_rows, sum(changed_rows)::bigint as changed_rows, sum(unchanged_rows)::bigint as unchanged_rows,
       sum(repeated_rows)::bigint as repeated_rows, sum(null_key_rows)::bigint as null_key_rows
from counts group by all
