-- Status changes of each order, its payment and its shipment.
with first_version as (
    select order_id, payment_id, shipping_id from (
        select *, row_number() over (partition by order_id order by updated_at) as n from source_orders where order_id is not null)
    where n = 1
),
entries as (
    select distinct order_id, updated_at as recorded_at, 1 as place, 'order' as source, order_status as status
    from source_orders where order_id is not null
    union all
    select distinct f.order_id, p.ingestion_ts, 2, 'payment', p.payment_status from first_version f join raw_payments p on p.payment_id = f.payment_id
    union all
    select distinct f.order_id, s.ingestion_ts, 3, 'shipping', s.shipping_status from first_version f join raw_shipping s on s.shipping_id = f.shipping_id
),
marked as (
    select *, lag(status) over w as before, row_number() over w as n from entries window w as (partition by order_id, place order by recorded_at)
)
select order_id, row_number() over (partition by order_id order by recorded_at, place) as position, recorded_at, source, status
from marked where n = 1 or before is distinct from status
