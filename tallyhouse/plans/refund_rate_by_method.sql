-- Refunded and failed staged payments per method and ISO week.
select payment_method, cast(date_trunc('week', payment_timestamp) as date) as week_start,
       count(*) as payments,
       count(*) filter (where payment_status = 'refunded') as refunded,
       count(*) filter (where payment_status = 'failed') as failed,
       count(*) filter (where payment_status = 'refunded') / count(*) as refund_rate,
       count(*) filter (where payment_status = 'failed') / count(*) as failure_rate
from clean_payments
group by all
