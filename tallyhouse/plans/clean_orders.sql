-- First version of each order id (NULL ids form one group), then positive quantities only.
select * exclude (rn), cast(order_timestamp as date) as order_date
from (
    select *, row_number() over (partition by order_id order by updated_at) as rn
    from source_orders
)
where rn = 1 and quantity > 0
