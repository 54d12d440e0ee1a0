-- Raw customers as read back from a CSV export: empty text comes back as NULL.
select nullif(customer_id, '') as customer_id, nullif(first_name, '') as first_name, nullif(last_name, '') as last_name,
       nullif(email, '') as email, nullif(country, '') as country, signup_date,
       nullif(customer_segment, '') as customer_segment, ingestion_ts, nullif(source_file, '') as source_file
from raw_customers
