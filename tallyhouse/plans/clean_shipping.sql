-- Latest status row of each shipment.
select * exclude (rn)
from (
    select *, row_number() over (partition by shipping_id order by ingestion_ts desc) as rn
    from raw_shipping
)
where rn = 1
