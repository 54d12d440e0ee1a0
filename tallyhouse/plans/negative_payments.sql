-- Payments below zero, in raw history and in staging.
select 'raw' as scope, count(*) filter (where amount_paid < 0) as violations from raw_payments
union all
select 'staging', count(*) filter (where amount_paid < 0) from clean_payments
