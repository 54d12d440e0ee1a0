-- Periods of unchanged sale price, cost price and active flag per product.
with loads as (
    select product_id, ingestion_ts, max(struct_pack(sale_price, cost_price, is_active)) as v
    from raw_products
    where product_id is not null
    group by product_id, ingestion_ts
),
starts as (
    select *, lag(v) over (partition by product_id order by ingestion_ts) as prev
    from loads
)
select product_id, v.sale_price, v.cost_price, v.is_active, ingestion_ts as valid_from,
       lead(ingestion_ts) over (partition by product_id order by ingestion_ts) as valid_to
from starts
where prev is null or prev is distinct from v
