-- Each staged order's net revenue against the amount of its payment.
select o.order_id, o.payment_id,
       cast(o.quantity * o.unit_price - o.discount_amount as decimal(24,2)) as gross_revenue,
       p.amount_paid,
       cast(p.amount_paid - (o.quantity * o.unit_price - o.discount_amount) as decimal(25,2)) as difference,
       case when p.payment_id is null then 'missing_payment'
            when p.amount_paid - (o.quantity * o.unit_price - o.discount_amount) is null then 'unknown'
            when p.amount_paid - (o.quantity * o.unit_price - o.discount_amount) = 0 then 'match'
            when p.amount_paid - (o.quantity * o.unit_price - o.discount_amount) < 0 then 'underpaid'
            else 'overpaid' end as outcome
from clean_orders o
left join clean_payments p on o.payment_id = p.payment_id
