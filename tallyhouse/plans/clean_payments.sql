-- Latest version of each payment, then non-negative amounts only.
select * exclude (rn)
from (
    select *, row_number() over (partition by payment_id order by ingestion_ts desc) as rn
    from raw_payments
)
where rn = 1 and amount_paid >= 0
