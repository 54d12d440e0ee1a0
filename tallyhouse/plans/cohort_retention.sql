-- Customers of each first-order month who order again in each later month.
with active as (
    select distinct customer_id, cast(date_trunc('month', order_date) as date) as month
    from fact_orders where customer_id is not null and order_date is not null
),
dated as (
    select *, min(month) over (partition by customer_id) as cohort_month from active
),
counts as (
    select cohort_month, datediff('month', cohort_month, month) as month_offset, count(*) as customers
    from dated group by all
)
select c.cohort_month, c.month_offset, c.customers, s.customers as cohort_customers,
       c.customers / s.customers as retention
from counts c join counts s on s.cohort_month = c.cohort_month and s.month_offset = 0
